-- Share of current incidents with an arrest, as a percentage.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT count(*) FILTER (WHERE arrest) AS positives,
       count(*) AS total,
       CASE WHEN count(*) > 0
            THEN round(100.0 * count(*) FILTER (WHERE arrest) / count(*), 2) END AS pct
FROM current
