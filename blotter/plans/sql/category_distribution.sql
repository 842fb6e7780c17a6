-- The ten most frequent categories among current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT primary_type, count(*) AS n
FROM current
GROUP BY primary_type
ORDER BY n DESC, primary_type ASC NULLS FIRST
LIMIT 10
