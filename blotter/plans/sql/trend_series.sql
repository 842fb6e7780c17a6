-- Current incidents per non-NULL stored year.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT year, count(*) AS n
FROM current
WHERE year IS NOT NULL
GROUP BY year
ORDER BY year
