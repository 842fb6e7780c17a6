-- The twenty street blocks with the most current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT block, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests
FROM current
GROUP BY block
ORDER BY n DESC, block ASC NULLS FIRST
LIMIT 20
