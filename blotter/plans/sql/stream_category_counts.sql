-- Current incidents per category, as the live stream ends.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT primary_type, count(*) AS n
FROM current
GROUP BY primary_type
