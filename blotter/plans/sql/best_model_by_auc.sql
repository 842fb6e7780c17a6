-- The model with the highest held-out AUC in each run.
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
),
per_score AS (
    SELECT run_id, model, raw_score,
           count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scores GROUP BY run_id, model, raw_score
),
cum AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model ORDER BY raw_score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
    FROM per_score
),
aucs AS (
    SELECT run_id, model, CAST(sum(pos) + sum(neg) AS BIGINT) AS rows,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
    FROM cum GROUP BY run_id, model
),
board AS (
    SELECT m.run_id, m.model,
           CAST(row_number() OVER (PARTITION BY m.run_id ORDER BY a.auc DESC NULLS LAST,
                CASE m.model WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                             WHEN 'gbt' THEN 2 ELSE 3 END, m.model) AS INTEGER) AS rank,
           a.auc, m.accuracy, m.weighted_precision, m.weighted_recall, m.weighted_f1,
           m.tn, m.fp, m.fn, m.tp
    FROM metrics m LEFT JOIN aucs a ON a.run_id = m.run_id AND a.model = m.model
)
SELECT run_id, model, auc FROM board WHERE rank = 1
