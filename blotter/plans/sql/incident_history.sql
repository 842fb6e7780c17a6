-- Every version of every incident with its period of validity and the columns it changed.
WITH versions AS (SELECT DISTINCT * FROM incidents),
compared AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(updated_on) OVER w AS valid_to,
           lead(updated_on) OVER w IS NULL AS is_current, [
           CASE WHEN case_number IS DISTINCT FROM lag(case_number) OVER w THEN 'case_number' END,
           CASE WHEN date_text IS DISTINCT FROM lag(date_text) OVER w THEN 'date_text' END,
           CASE WHEN block IS DISTINCT FROM lag(block) OVER w THEN 'block' END,
           CASE WHEN iucr IS DISTINCT FROM lag(iucr) OVER w THEN 'iucr' END,
           CASE WHEN primary_type IS DISTINCT FROM lag(primary_type) OVER w THEN 'primary_type' END,
           CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
           CASE WHEN location_description IS DISTINCT FROM lag(location_description) OVER w THEN 'location_description' END,
           CASE WHEN arrest IS DISTINCT FROM lag(arrest) OVER w THEN 'arrest' END,
           CASE WHEN domestic IS DISTINCT FROM lag(domestic) OVER w THEN 'domestic' END,
           CASE WHEN beat IS DISTINCT FROM lag(beat) OVER w THEN 'beat' END,
           CASE WHEN district IS DISTINCT FROM lag(district) OVER w THEN 'district' END,
           CASE WHEN ward IS DISTINCT FROM lag(ward) OVER w THEN 'ward' END,
           CASE WHEN community_area IS DISTINCT FROM lag(community_area) OVER w THEN 'community_area' END,
           CASE WHEN fbi_code IS DISTINCT FROM lag(fbi_code) OVER w THEN 'fbi_code' END,
           CASE WHEN x_coordinate IS DISTINCT FROM lag(x_coordinate) OVER w THEN 'x_coordinate' END,
           CASE WHEN y_coordinate IS DISTINCT FROM lag(y_coordinate) OVER w THEN 'y_coordinate' END,
           CASE WHEN year IS DISTINCT FROM lag(year) OVER w THEN 'year' END,
           CASE WHEN latitude IS DISTINCT FROM lag(latitude) OVER w THEN 'latitude' END,
           CASE WHEN longitude IS DISTINCT FROM lag(longitude) OVER w THEN 'longitude' END,
           CASE WHEN location IS DISTINCT FROM lag(location) OVER w THEN 'location' END
           ] AS differing
    FROM versions
    WINDOW w AS (PARTITION BY incident_id ORDER BY updated_on)
)
SELECT * EXCLUDE (differing),
       CASE WHEN version = 1 THEN [] ELSE list_filter(differing, lambda c: c IS NOT NULL) END AS changed
FROM compared
