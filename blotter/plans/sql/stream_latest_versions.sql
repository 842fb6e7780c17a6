-- The latest version of every incident, as the streaming upsert leaves it.
SELECT * FROM incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
