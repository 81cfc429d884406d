-- Every combination of the three sources' rows for a site and day.
SELECT
    coalesce(w.site_id, s.site_id, t.site_id) AS site_id,
    coalesce(w.obs_date, s.obs_date, t.obs_date) AS obs_date,
    w.row_id AS weather_row_id,
    s.row_id AS soil_row_id,
    t.row_id AS station_row_id,
    coalesce(w.tmean, t.tmean) AS tmean,
    coalesce(w.tmin, t.tmin) AS tmin,
    coalesce(w.tmax, t.tmax) AS tmax,
    coalesce(w.humidite, t.humidite) AS humidite,
    coalesce(w.soil_temp, s.soil_temp, t.soil_temp) AS soil_temp,
    coalesce(w.soil_moisture, s.soil_moisture, t.soil_moisture) AS soil_moisture,
    s.* EXCLUDE (row_id, site_id, obs_date, soil_temp, soil_moisture, categorie),
    station_id,
    eto,
    solar_radiation,
    wind_speed
FROM $weather AS w
FULL JOIN $soil AS s ON s.site_id = w.site_id AND s.obs_date IS NOT DISTINCT FROM w.obs_date
FULL JOIN $stations AS t
    ON t.site_id = coalesce(w.site_id, s.site_id) AND t.obs_date IS NOT DISTINCT FROM coalesce(w.obs_date, s.obs_date)
