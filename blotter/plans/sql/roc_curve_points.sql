-- True and false positive rates at every distinct raw score threshold.
WITH scores AS (SELECT DISTINCT * FROM model_scores),
per_score AS (
    SELECT run_id, model, raw_score,
           count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scores GROUP BY run_id, model, raw_score
),
cum AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY run_id, model ORDER BY raw_score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_at_or_above,
           sum(neg) OVER (PARTITION BY run_id, model ORDER BY raw_score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_at_or_above,
           sum(pos) OVER (PARTITION BY run_id, model) AS p,
           sum(neg) OVER (PARTITION BY run_id, model) AS n
    FROM per_score
)
SELECT run_id, model, raw_score AS threshold,
       CASE WHEN p > 0 THEN pos_at_or_above / p END AS tpr,
       CASE WHEN n > 0 THEN neg_at_or_above / n END AS fpr
FROM cum
