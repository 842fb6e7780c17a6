-- The 25 densest 0.01-degree grid cells of current incidents.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS n,
       count(*) FILTER (WHERE arrest) AS arrests
FROM current
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
ORDER BY n DESC, lat_cell, lon_cell
LIMIT 25
