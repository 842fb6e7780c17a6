-- Category and domestic-text dictionaries learned from training rows.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
clean AS (
    SELECT * FROM (
        SELECT incident_id, primary_type, location_description, district, year,
               CAST(hour(CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS hour,
               CASE WHEN domestic THEN 'true' WHEN NOT domestic THEN 'false' END AS domestic_str,
               CAST(arrest AS INTEGER) AS label
        FROM current)
    WHERE district IS NOT NULL AND primary_type IS NOT NULL AND hour IS NOT NULL
      AND domestic_str IS NOT NULL AND label IS NOT NULL
),
sampled AS (
    SELECT * FROM clean
    WHERE substr(md5('sample:42:' || CAST(incident_id AS VARCHAR)), 1, 8) < '0ccccccc'
),
split AS (
    SELECT *, CASE WHEN substr(md5('split:42:' || CAST(incident_id AS VARCHAR)), 1, 8) < 'cccccccc'
                   THEN 'train' ELSE 'test' END AS split
    FROM sampled
),
dict AS (
    SELECT feature, value, n,
           CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS DOUBLE) AS code
    FROM (
        SELECT 'primary_type' AS feature, primary_type AS value, count(*) AS n
        FROM split WHERE split = 'train' GROUP BY primary_type
        UNION ALL
        SELECT 'domestic_str', domestic_str, count(*)
        FROM split WHERE split = 'train' GROUP BY domestic_str)
),
vectors AS (
    SELECT s.incident_id, s.split,
           [p.code, CAST(s.hour AS DOUBLE), d.code, CAST(s.district AS DOUBLE)] AS features,
           s.label
    FROM split s
    JOIN dict p ON p.feature = 'primary_type' AND p.value = s.primary_type
    JOIN dict d ON d.feature = 'domestic_str' AND d.value = s.domestic_str
)
SELECT feature, value, n, code FROM dict
