-- The five most frequent location descriptions in each recorded district.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
counts AS (
    SELECT district, location_description, count(*) AS n
    FROM current WHERE district IS NOT NULL AND location_description IS NOT NULL
    GROUP BY district, location_description
),
ranked AS (
    SELECT district,
           CAST(row_number() OVER (PARTITION BY district ORDER BY n DESC, location_description ASC) AS INTEGER) AS rank,
           location_description, n
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
