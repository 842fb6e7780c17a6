-- Arrest counts and rate per hour of occurrence.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT CAST(hour(CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS hour, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests, avg(CAST(arrest AS INTEGER)) AS rate
FROM current
GROUP BY 1
