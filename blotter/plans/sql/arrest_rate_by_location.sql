-- Arrest rate per location description with 100+ current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT location_description, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests, avg(CAST(arrest AS INTEGER)) AS rate
FROM current
WHERE location_description IS NOT NULL
GROUP BY location_description
HAVING count(*) >= 100
