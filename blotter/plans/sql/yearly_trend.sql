-- Current incidents per stored year, NULL year included.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT year, count(*) AS n
FROM current
GROUP BY year
ORDER BY year ASC NULLS FIRST
