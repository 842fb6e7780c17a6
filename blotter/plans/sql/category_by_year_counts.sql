-- Current incidents per stored year and category.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT year, primary_type, count(*) AS n
FROM current
GROUP BY year, primary_type
