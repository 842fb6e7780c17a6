-- Top categories, top locations, yearly counts, overall rate and top rates in one table.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
cat AS (
    SELECT primary_type AS key, count(*) AS n FROM current GROUP BY primary_type
    ORDER BY n DESC, key ASC NULLS FIRST LIMIT 10
),
loc AS (
    SELECT location_description AS key, count(*) AS n FROM current
    WHERE location_description IS NOT NULL GROUP BY location_description
    ORDER BY n DESC, key ASC LIMIT 10
),
yr AS (SELECT year, count(*) AS n FROM current GROUP BY year),
rates AS (
    SELECT primary_type AS key, count(*) AS n, avg(CAST(arrest AS INTEGER)) AS rate
    FROM current GROUP BY primary_type HAVING count(*) >= 100
    ORDER BY rate DESC NULLS LAST, key ASC NULLS FIRST LIMIT 15
)
SELECT 'category' AS section, CAST(row_number() OVER (ORDER BY n DESC, key ASC NULLS FIRST) AS INTEGER) AS rank,
       key, n, CAST(NULL AS DOUBLE) AS rate FROM cat
UNION ALL
SELECT 'location', CAST(row_number() OVER (ORDER BY n DESC, key ASC) AS INTEGER), key, n, NULL FROM loc
UNION ALL
SELECT 'year', CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST) AS INTEGER), CAST(year AS VARCHAR), n, NULL FROM yr
UNION ALL
SELECT 'overall', 1, NULL, count(*),
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE arrest)) / count(*) END FROM current
UNION ALL
SELECT 'rate', CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, key ASC NULLS FIRST) AS INTEGER), key, n, rate FROM rates
