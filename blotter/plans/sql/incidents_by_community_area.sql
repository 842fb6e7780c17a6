-- Incidents, arrests and distinct beats per community area of the incident's beat.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT b.community_area, count(*) AS n, count(*) FILTER (WHERE c.arrest) AS arrests,
       count(DISTINCT c.beat) AS beats
FROM current c JOIN beats b ON b.beat = c.beat
GROUP BY b.community_area
