WITH settings AS $settings_in_force, weather AS (
    SELECT
        device_id,
        event_time,
        last_value(air_temp IGNORE NULLS) OVER polled AS air_temp,
        last_value(air_humidity IGNORE NULLS) OVER polled AS air_humidity,
        last_value(description IGNORE NULLS) OVER polled AS description
    FROM $current_weather_parse
    WINDOW polled AS (PARTITION BY device_id ORDER BY event_time, poll_id)
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY poll_id DESC) = 1
)
SELECT
    tick_id,
    t.device_id,
    t.event_time,
    last_value(soil_moisture IGNORE NULLS) OVER timeline AS soil_moisture,
    last_value(soil_temp IGNORE NULLS) OVER timeline AS soil_temp,
    c.setting_value AS categorie,
    s.setting_value AS surface_m2,
    m.setting_value = 1 AS manual_on,
    air_temp,
    air_humidity,
    description
FROM $sensor_convert_stream AS t
ASOF LEFT JOIN (FROM settings WHERE setting = 'categorie') AS c USING (device_id, event_time)
ASOF LEFT JOIN (FROM settings WHERE setting = 'surface') AS s USING (device_id, event_time)
ASOF LEFT JOIN (FROM settings WHERE setting = 'manual') AS m USING (device_id, event_time)
ASOF LEFT JOIN weather USING (device_id, event_time)
WINDOW timeline AS (PARTITION BY t.device_id ORDER BY t.event_time, tick_id)
