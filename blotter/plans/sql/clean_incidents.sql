-- Current incidents usable for modelling, with hour, label and domestic text.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
prepared AS (
    SELECT incident_id, primary_type, location_description, district, year,
           CAST(hour(CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS hour,
           CASE WHEN domestic THEN 'true' WHEN NOT domestic THEN 'false' END AS domestic_str,
           CAST(arrest AS INTEGER) AS label
    FROM current
)
SELECT * FROM prepared
WHERE district IS NOT NULL AND primary_type IS NOT NULL AND hour IS NOT NULL
  AND domestic_str IS NOT NULL AND label IS NOT NULL
