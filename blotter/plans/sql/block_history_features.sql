-- Incidents and arrests of the past 365 days that were known on a block when an incident occurred.
WITH versions AS (
    SELECT *, lead(updated_on) OVER (PARTITION BY incident_id ORDER BY updated_on) AS replaced_on
    FROM (
        SELECT DISTINCT incident_id, updated_on, block, primary_type, district, domestic, arrest,
               CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
        FROM incidents
    )
),
moments AS (
    SELECT incident_id, block, occurred_at FROM versions
    WHERE replaced_on IS NULL AND district IS NOT NULL AND primary_type IS NOT NULL
      AND occurred_at IS NOT NULL AND domestic IS NOT NULL AND arrest IS NOT NULL
)
SELECT m.incident_id, count(v.incident_id) AS known_incidents, count(*) FILTER (WHERE v.arrest) AS known_arrests
FROM moments m LEFT JOIN versions v
  ON v.block = m.block AND v.updated_on <= m.occurred_at AND (v.replaced_on IS NULL OR v.replaced_on > m.occurred_at)
 AND v.occurred_at < m.occurred_at AND v.occurred_at >= m.occurred_at - INTERVAL 365 DAY
GROUP BY m.incident_id
