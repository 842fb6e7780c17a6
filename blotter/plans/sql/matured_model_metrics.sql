-- AUC and accuracy of each run and model by stored labels and by the outcomes known today.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
judged AS (
    SELECT s.*, CAST(c.arrest AS INTEGER) AS outcome
    FROM (SELECT DISTINCT * FROM model_scores) s JOIN current c USING (incident_id)
    WHERE c.arrest IS NOT NULL
),
stored AS (
    SELECT run_id, model,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
    FROM (
        SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model ORDER BY raw_score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
        FROM (SELECT run_id, model, raw_score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
              FROM judged GROUP BY run_id, model, raw_score)
    ) GROUP BY run_id, model
),
today AS (
    SELECT run_id, model,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
    FROM (
        SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model ORDER BY raw_score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
        FROM (SELECT run_id, model, raw_score, count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome = 0) AS neg
              FROM judged GROUP BY run_id, model, raw_score)
    ) GROUP BY run_id, model
),
counts AS (
    SELECT run_id, model, count(*) AS rows, count(*) FILTER (WHERE label <> outcome) AS changed,
           avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
           avg(CASE WHEN outcome = prediction THEN 1.0 ELSE 0.0 END) AS current_accuracy
    FROM judged GROUP BY run_id, model
)
SELECT run_id, model, rows, changed, stored.auc, today.auc AS current_auc, accuracy, current_accuracy
FROM counts JOIN stored USING (run_id, model) JOIN today USING (run_id, model)
