-- The three most frequent categories in each recorded district.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
counts AS (
    SELECT district, primary_type, count(*) AS n
    FROM current WHERE district IS NOT NULL
    GROUP BY district, primary_type
),
ranked AS (
    SELECT district,
           CAST(row_number() OVER (PARTITION BY district ORDER BY n DESC, primary_type ASC NULLS FIRST) AS INTEGER) AS rank,
           primary_type, n
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
