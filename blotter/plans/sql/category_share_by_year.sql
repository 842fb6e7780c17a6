-- Each category's share of its stored year's current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT year, primary_type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM current
WHERE year IS NOT NULL
GROUP BY year, primary_type
