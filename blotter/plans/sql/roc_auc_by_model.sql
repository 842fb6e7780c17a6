-- Exact AUC of each model's distinct held-out raw scores per run.
WITH scores AS (SELECT DISTINCT * FROM model_scores),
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
)
SELECT * FROM aucs
