-- Current incidents, unchanged by the CSV round trip.
SELECT * FROM incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
