-- Arrest counts and rate per recorded district.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT district, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests, avg(CAST(arrest AS INTEGER)) AS rate
FROM current
GROUP BY district
