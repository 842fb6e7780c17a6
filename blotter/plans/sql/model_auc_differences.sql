-- AUCs of two models on the incidents both scored, and the standard error of their difference.
WITH scores AS (SELECT DISTINCT * FROM model_scores),
pairs AS (
    SELECT a.run_id, a.model AS model_a, b.model AS model_b, a.label, a.raw_score AS score_a, b.raw_score AS score_b
    FROM scores a JOIN scores b USING (run_id, incident_id, label)
    WHERE a.model < b.model
),
placed AS (
    SELECT *,
           sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER grp AS negatives,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER grp AS positives,
           sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER up_a - sum(CASE WHEN label = 0 THEN 0.5 ELSE 0 END) OVER tie_a AS below_a,
           sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER up_b - sum(CASE WHEN label = 0 THEN 0.5 ELSE 0 END) OVER tie_b AS below_b,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER down_a - sum(CASE WHEN label = 1 THEN 0.5 ELSE 0 END) OVER tie_a AS above_a,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER down_b - sum(CASE WHEN label = 1 THEN 0.5 ELSE 0 END) OVER tie_b AS above_b
    FROM pairs
    WINDOW grp AS (PARTITION BY run_id, model_a, model_b),
           up_a AS (PARTITION BY run_id, model_a, model_b ORDER BY score_a),
           up_b AS (PARTITION BY run_id, model_a, model_b ORDER BY score_b),
           down_a AS (PARTITION BY run_id, model_a, model_b ORDER BY score_a DESC),
           down_b AS (PARTITION BY run_id, model_a, model_b ORDER BY score_b DESC),
           tie_a AS (PARTITION BY run_id, model_a, model_b, score_a),
           tie_b AS (PARTITION BY run_id, model_a, model_b, score_b)
),
shares AS (
    SELECT run_id, model_a, model_b, label,
           CASE WHEN label = 1 THEN below_a / nullif(negatives, 0) ELSE above_a / nullif(positives, 0) END AS place_a,
           CASE WHEN label = 1 THEN below_b / nullif(negatives, 0) ELSE above_b / nullif(positives, 0) END AS place_b
    FROM placed
)
SELECT run_id, model_a, model_b, count(*) AS rows,
       avg(place_a) FILTER (WHERE label = 1) AS auc_a,
       avg(place_b) FILTER (WHERE label = 1) AS auc_b,
       sqrt(var_samp(place_a - place_b) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
            + var_samp(place_a - place_b) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0)) AS standard_error
FROM shares GROUP BY run_id, model_a, model_b
