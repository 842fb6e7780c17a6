-- Confusion counts of each model's distinct held-out predictions per run.
WITH scores AS (SELECT DISTINCT * FROM model_scores)
SELECT run_id, model,
           count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp
FROM scores GROUP BY run_id, model
