-- Current incidents last updated more than 365 days after they occurred.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
timed AS (SELECT incident_id, updated_on, CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at FROM current),
delays AS (
    SELECT incident_id, occurred_at, updated_on,
           CAST(date_diff('microsecond', occurred_at, updated_on) AS DOUBLE) / 86400000000.0 AS delay_days
    FROM timed WHERE occurred_at IS NOT NULL
)
SELECT * FROM delays WHERE delay_days > 365
