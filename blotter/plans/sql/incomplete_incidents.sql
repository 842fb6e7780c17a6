-- Current incidents missing a field the model needs, naming the missing fields.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
prepared AS (
    SELECT incident_id, district, primary_type, hour(CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS hour, domestic, arrest AS label
    FROM current
)
SELECT incident_id,
       concat_ws(',',
           CASE WHEN district IS NULL THEN 'district' END,
           CASE WHEN primary_type IS NULL THEN 'primary_type' END,
           CASE WHEN hour IS NULL THEN 'hour' END,
           CASE WHEN domestic IS NULL THEN 'domestic' END,
           CASE WHEN label IS NULL THEN 'label' END) AS missing
FROM prepared
WHERE district IS NULL OR primary_type IS NULL OR hour IS NULL OR domestic IS NULL OR label IS NULL
