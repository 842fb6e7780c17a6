-- Share and dictionary code of each value in consecutive training runs.
WITH trained AS (SELECT DISTINCT * FROM training_rows),
runs AS (
    SELECT run_id, total, lag(run_id) OVER (ORDER BY first_at, run_id) AS previous_run_id
    FROM (SELECT run_id, min(trained_at) AS first_at, count(*) AS total FROM trained GROUP BY run_id)
),
named AS (
    SELECT run_id, 'primary_type' AS feature, primary_type AS value FROM trained
    UNION ALL
    SELECT run_id, 'domestic_str' AS feature, domestic_str AS value FROM trained
),
coded AS (
    SELECT run_id, feature, value, n, n / total AS share,
           CAST(row_number() OVER (PARTITION BY run_id, feature ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
    FROM (SELECT run_id, feature, value, count(*) AS n FROM named WHERE value IS NOT NULL GROUP BY run_id, feature, value)
    JOIN runs USING (run_id)
),
pairs AS (
    SELECT DISTINCT r.run_id, r.previous_run_id, c.feature, c.value
    FROM runs r JOIN coded c ON c.run_id IN (r.run_id, r.previous_run_id)
    WHERE r.previous_run_id IS NOT NULL
)
SELECT p.run_id, p.previous_run_id, p.feature, p.value,
       coalesce(b.n, 0) AS previous_n, coalesce(a.n, 0) AS n,
       coalesce(b.share, 0) AS previous_share, coalesce(a.share, 0) AS share,
       coalesce(a.share, 0) - coalesce(b.share, 0) AS share_change,
       b.code AS previous_code, a.code AS code, a.code IS DISTINCT FROM b.code AS stale
FROM pairs p
LEFT JOIN coded a ON a.run_id = p.run_id AND a.feature = p.feature AND a.value = p.value
LEFT JOIN coded b ON b.run_id = p.previous_run_id AND b.feature = p.feature AND b.value = p.value
