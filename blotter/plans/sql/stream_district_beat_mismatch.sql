-- Every version whose recorded district differs from the district of its beat.
SELECT DISTINCT i.incident_id, i.updated_on, i.beat, i.district, b.district AS beat_district
FROM incidents i JOIN beats b ON b.beat = i.beat
WHERE i.district IS NOT NULL AND i.district <> b.district
