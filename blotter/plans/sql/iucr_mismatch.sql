-- Current incidents whose category differs from their offense code's category.
WITH current AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
)
SELECT c.incident_id, c.iucr, c.primary_type, k.primary_type AS code_primary_type
FROM current c JOIN iucr_codes k ON k.iucr = c.iucr
WHERE c.primary_type IS DISTINCT FROM k.primary_type
