-- Current incidents whose recorded district differs from the district of their beat.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT c.incident_id, c.beat, c.district, b.district AS beat_district
FROM current c JOIN beats b ON b.beat = c.beat
WHERE c.district IS NOT NULL AND c.district <> b.district
