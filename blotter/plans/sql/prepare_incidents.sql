-- Every raw row with hour of occurrence, integer label and domestic text.
SELECT *, CAST(hour(CASE WHEN regexp_full_match(date_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS hour, CAST(arrest AS INTEGER) AS label,
       CASE WHEN domestic THEN 'true' WHEN NOT domestic THEN 'false' END AS domestic_str
FROM incidents
