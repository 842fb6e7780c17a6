-- Current incidents whose stored year differs from the year of their occurrence text.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
timed AS (SELECT incident_id, date_text, year, CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at FROM current)
SELECT incident_id, date_text, year
FROM timed
WHERE year IS NOT NULL AND occurred_at IS NOT NULL AND year(occurred_at) <> year
