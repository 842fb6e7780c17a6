-- Mean predicted probability and actual arrest rate in ten buckets per run and model.
WITH scores AS (SELECT DISTINCT * FROM model_scores),
edges AS (SELECT b, b / 10 AS low, (b + 1) / 10 AS high FROM range(10) AS r(b))
SELECT run_id, model, CAST(b AS INTEGER) AS bucket, count(*) AS rows, avg(probability) AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS arrest_rate
FROM scores JOIN edges ON probability >= low AND (probability < high OR b = 9)
GROUP BY run_id, model, b
