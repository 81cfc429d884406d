SELECT s.*, $vpd_formula AS vpd, ra
FROM $stations AS s
LEFT JOIN $radiation AS r ON r.site_id = s.site_id AND r.day_of_year = dayofyear(s.obs_date)
WHERE obs_date IS NOT NULL
