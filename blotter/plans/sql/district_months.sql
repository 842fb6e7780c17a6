-- Incidents per district in each of the latest twelve months and in the same month a year earlier.
WITH current AS (
    SELECT district, try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') AS occurred_at FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
located AS (
    SELECT district, CAST(date_trunc('month', occurred_at) AS DATE) AS month
    FROM current WHERE district IS NOT NULL AND occurred_at IS NOT NULL
),
span AS (SELECT CAST(max(month) - INTERVAL 11 MONTH AS DATE) AS first_month FROM located),
months AS (
    SELECT CAST(first_month + to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM span, range(12) r(i)
),
districts AS (SELECT DISTINCT district FROM located, span WHERE month < first_month)
SELECT district, m.month,
       (SELECT count(*) FROM located l WHERE l.district = d.district AND l.month = m.month) AS n,
       (SELECT count(*) FROM located l WHERE l.district = d.district AND l.month = m.month - INTERVAL 1 YEAR) AS last_year
FROM districts d, months m
