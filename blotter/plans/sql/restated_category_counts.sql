-- Incidents per year and category as published at the start of 2026 and as known now.
WITH current AS (
    SELECT incident_id, year, primary_type FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
published AS (
    SELECT incident_id, year, primary_type FROM incidents
    WHERE updated_on <= TIMESTAMP '2026-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
both_states AS (
    SELECT c.year AS year, c.primary_type AS primary_type, p.year AS old_year, p.primary_type AS old_type,
           p.incident_id IS NOT NULL AS was_published,
           p.year IS NOT DISTINCT FROM c.year AND p.primary_type IS NOT DISTINCT FROM c.primary_type AS stayed
    FROM current c LEFT JOIN published p USING (incident_id)
),
entries AS (
    SELECT year, primary_type, 0 AS published_n, 1 AS n, (NOT was_published)::INT AS added,
           (was_published AND NOT stayed)::INT AS moved_in, 0 AS moved_out
    FROM both_states
    UNION ALL
    SELECT old_year, old_type, 1, 0, 0, 0, (NOT stayed)::INT FROM both_states WHERE was_published
)
SELECT year, primary_type, CAST(sum(published_n) AS BIGINT) AS published_n, CAST(sum(n) AS BIGINT) AS n,
       CAST(sum(added) AS BIGINT) AS added, CAST(sum(moved_in) AS BIGINT) AS moved_in,
       CAST(sum(moved_out) AS BIGINT) AS moved_out
FROM entries GROUP BY year, primary_type
