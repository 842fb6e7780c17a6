-- Incidents whose arrest flag differs between their first and latest version.
WITH versions AS (
    SELECT DISTINCT incident_id, updated_on, arrest FROM incidents
),
ends AS (
    SELECT incident_id,
           arg_min_null(arrest, updated_on) AS first_arrest,
           arg_max_null(arrest, updated_on) AS last_arrest,
           min(updated_on) AS first_updated_on,
           max(updated_on) AS last_updated_on,
           count(*) AS versions
    FROM versions GROUP BY incident_id
)
SELECT * FROM ends WHERE versions >= 2 AND first_arrest IS DISTINCT FROM last_arrest
