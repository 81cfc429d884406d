SELECT p.site_id, obs_date, file_id, station_id, tmean, tmin, tmax, humidite, eto, solar_radiation, wind_speed,
    $vpd_formula AS vpd, ra
FROM $station_response_parse AS p
JOIN landed_files USING (file_id)
LEFT JOIN $radiation AS r ON r.site_id = p.site_id AND r.day_of_year = dayofyear(p.obs_date)
WHERE obs_date IS NOT NULL
QUALIFY
    row_number() OVER (PARTITION BY p.site_id, obs_date ORDER BY landed_at DESC, file_id DESC, record_index DESC) = 1
