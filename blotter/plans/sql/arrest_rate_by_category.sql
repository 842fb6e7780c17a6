-- The fifteen categories with the highest arrest rate among those with 100+ current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT primary_type, count(*) AS n, avg(CAST(arrest AS INTEGER)) AS rate
FROM current
GROUP BY primary_type
HAVING count(*) >= 100
ORDER BY rate DESC NULLS LAST, primary_type ASC NULLS FIRST
LIMIT 15
