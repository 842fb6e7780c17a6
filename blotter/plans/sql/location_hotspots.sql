-- The ten most frequent non-NULL location descriptions among current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT location_description, count(*) AS n
FROM current
WHERE location_description IS NOT NULL
GROUP BY location_description
ORDER BY n DESC, location_description ASC
LIMIT 10
