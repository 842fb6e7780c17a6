-- Arrest counts and rate for index and non-index offenses; unknown codes form the NULL group.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT k.index_code, count(*) AS n, count(*) FILTER (WHERE c.arrest) AS arrests,
       avg(CAST(c.arrest AS INTEGER)) AS rate
FROM current c LEFT JOIN iucr_codes k ON k.iucr = c.iucr
GROUP BY k.index_code
