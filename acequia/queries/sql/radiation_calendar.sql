SELECT site_id, DATE '2023-12-31' + day_of_year::INTEGER AS obs_date, day_of_year::INTEGER AS day_of_year, ra
FROM $radiation
