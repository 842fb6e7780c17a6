-- Series of incidents of one category on one block, each at most 14 days after the one before.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
timed AS (
    SELECT block, primary_type, arrest, (CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS occurred_at
    FROM current
),
gaps AS (
    SELECT *, coalesce(occurred_at - lag(occurred_at) OVER w > INTERVAL 14 DAY, true) AS begins
    FROM timed WHERE occurred_at IS NOT NULL
    WINDOW w AS (PARTITION BY block, primary_type ORDER BY occurred_at)
),
numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY block, primary_type ORDER BY occurred_at ROWS UNBOUNDED PRECEDING) AS series
    FROM gaps
)
SELECT block, primary_type, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests
FROM numbered GROUP BY block, primary_type, series HAVING count(*) >= 2
