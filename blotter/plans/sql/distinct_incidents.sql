-- The raw export without exact repeated rows.
SELECT DISTINCT * FROM incidents
