-- Current incidents per month of occurrence and category.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
timed AS (SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS DATE) AS month, primary_type FROM current)
SELECT month, primary_type, count(*) AS n
FROM timed
WHERE month IS NOT NULL
GROUP BY month, primary_type
