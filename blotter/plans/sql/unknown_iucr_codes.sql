-- Offense codes of current incidents that the code lookup does not contain.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT iucr, count(*) AS n
FROM current
WHERE NOT EXISTS (SELECT 1 FROM iucr_codes k WHERE k.iucr = current.iucr)
GROUP BY iucr
