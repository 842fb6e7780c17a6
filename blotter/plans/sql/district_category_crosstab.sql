-- Recorded districts against the main categories.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT district,
       count(*) AS total,
       count(*) FILTER (WHERE primary_type = 'THEFT') AS theft,
       count(*) FILTER (WHERE primary_type = 'BATTERY') AS battery,
       count(*) FILTER (WHERE primary_type = 'CRIMINAL DAMAGE') AS criminal_damage,
       count(*) FILTER (WHERE primary_type = 'NARCOTICS') AS narcotics,
       count(*) FILTER (WHERE primary_type = 'ASSAULT') AS assault,
       count(*) FILTER (WHERE primary_type IS NULL OR primary_type NOT IN
             ('THEFT', 'BATTERY', 'CRIMINAL DAMAGE', 'NARCOTICS', 'ASSAULT')) AS other
FROM current
WHERE district IS NOT NULL
GROUP BY district
