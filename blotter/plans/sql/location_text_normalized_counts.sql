-- Location counts after folding case and white-space spelling variants.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
keyed AS (
    SELECT upper(trim(regexp_replace(location_description, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'))) AS location_key,
           location_description
    FROM current
)
SELECT location_key, count(*) AS n, count(DISTINCT location_description) AS spellings
FROM keyed
WHERE location_key IS NOT NULL AND location_key <> ''
GROUP BY location_key
