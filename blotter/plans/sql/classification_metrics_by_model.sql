-- Accuracy and class-size-weighted precision, recall and F1 per run and model.
WITH scores AS (SELECT DISTINCT * FROM model_scores),
cm AS (
    SELECT run_id, model, count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp
    FROM scores GROUP BY run_id, model
),
w AS (
    SELECT *, tn + fp + fn + tp AS total,
           CASE WHEN tn + fp + fn + tp > 0 THEN (tn + fp) / (tn + fp + fn + tp) ELSE 0 END AS w0,
           CASE WHEN tn + fp + fn + tp > 0 THEN (tp + fn) / (tn + fp + fn + tp) ELSE 0 END AS w1
    FROM cm
),
metrics AS (
    SELECT run_id, model, tn, fp, fn, tp,
           CASE WHEN total > 0 THEN (tn + tp) / total ELSE 0 END AS accuracy,
           w0 * CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END
             + w1 * CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS weighted_precision,
           CASE WHEN total > 0 THEN (tn + tp) / total ELSE 0 END AS weighted_recall,
           w0 * CASE WHEN 2 * tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END
             + w1 * CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS weighted_f1
    FROM w
)
SELECT run_id, model, accuracy, weighted_precision, weighted_recall, weighted_f1 FROM metrics
