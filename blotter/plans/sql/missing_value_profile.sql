-- NULL and blank counts for every column of the raw export.
SELECT column_name, nulls, null_share, blanks FROM (
SELECT 0 AS pos, 'incident_id' AS column_name, count(*) FILTER (WHERE incident_id IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE incident_id IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 1 AS pos, 'case_number' AS column_name, count(*) FILTER (WHERE case_number IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE case_number IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(case_number, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 2 AS pos, 'date_text' AS column_name, count(*) FILTER (WHERE date_text IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date_text IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(date_text, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 3 AS pos, 'block' AS column_name, count(*) FILTER (WHERE block IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE block IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(block, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 4 AS pos, 'iucr' AS column_name, count(*) FILTER (WHERE iucr IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE iucr IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(iucr, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 5 AS pos, 'primary_type' AS column_name, count(*) FILTER (WHERE primary_type IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE primary_type IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(primary_type, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 6 AS pos, 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE description IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(description, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 7 AS pos, 'location_description' AS column_name, count(*) FILTER (WHERE location_description IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE location_description IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(location_description, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 8 AS pos, 'arrest' AS column_name, count(*) FILTER (WHERE arrest IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE arrest IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 9 AS pos, 'domestic' AS column_name, count(*) FILTER (WHERE domestic IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE domestic IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 10 AS pos, 'beat' AS column_name, count(*) FILTER (WHERE beat IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE beat IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 11 AS pos, 'district' AS column_name, count(*) FILTER (WHERE district IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE district IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 12 AS pos, 'ward' AS column_name, count(*) FILTER (WHERE ward IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ward IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 13 AS pos, 'community_area' AS column_name, count(*) FILTER (WHERE community_area IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE community_area IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 14 AS pos, 'fbi_code' AS column_name, count(*) FILTER (WHERE fbi_code IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fbi_code IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(fbi_code, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
UNION ALL
SELECT 15 AS pos, 'x_coordinate' AS column_name, count(*) FILTER (WHERE x_coordinate IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE x_coordinate IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 16 AS pos, 'y_coordinate' AS column_name, count(*) FILTER (WHERE y_coordinate IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE y_coordinate IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 17 AS pos, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE year IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 18 AS pos, 'updated_on' AS column_name, count(*) FILTER (WHERE updated_on IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE updated_on IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 19 AS pos, 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE latitude IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 20 AS pos, 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE longitude IS NULL) / count(*) END AS null_share,
       CAST(NULL AS BIGINT) AS blanks
FROM incidents
UNION ALL
SELECT 21 AS pos, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE location IS NULL) / count(*) END AS null_share,
       count(*) FILTER (WHERE regexp_full_match(location, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blanks
FROM incidents
) ORDER BY pos
