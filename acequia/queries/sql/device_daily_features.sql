WITH ground AS (
    SELECT device_id, $event_day AS obs_date, avg(soil_temp) AS soil_temp, avg(soil_moisture) AS soil_moisture,
        last(site_id ORDER BY event_time, tick_id) FILTER (site_id IS NOT NULL) AS site_id
    FROM $sensor_convert_stream
    GROUP BY ALL
), air AS (
    SELECT device_id, $event_day AS obs_date, avg(air_temp) AS tmean, min(air_temp) AS tmin, max(air_temp) AS tmax,
        avg(air_humidity) AS humidite
    FROM $current_weather_parse
    GROUP BY ALL
)
SELECT device_id, obs_date, ground.site_id, tmean, tmin, tmax, humidite, ra, $eto_formula AS eto, $vpd_formula AS vpd,
    soil_temp, soil_moisture
FROM ground
LEFT JOIN air USING (device_id, obs_date)
LEFT JOIN $radiation AS r ON r.site_id = ground.site_id AND r.day_of_year = dayofyear(obs_date)
