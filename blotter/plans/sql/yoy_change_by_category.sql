-- Year-over-year change in current incidents per category.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
counts AS (
    SELECT primary_type, year, count(*) AS n
    FROM current WHERE year IS NOT NULL
    GROUP BY primary_type, year
)
SELECT c.primary_type, c.year, c.n,
       coalesce(p.n, 0) AS prev_n,
       c.n - coalesce(p.n, 0) AS change,
       CASE WHEN coalesce(p.n, 0) <> 0 THEN 100.0 * (c.n - p.n) / p.n END AS pct_change
FROM counts c
LEFT JOIN counts p ON p.primary_type = c.primary_type AND p.year = c.year - 1
