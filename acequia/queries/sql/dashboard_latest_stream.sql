WITH readings AS $sensor_convert_stream, weather AS $current_weather_parse,
offers(device_id, pin, event_time, number_value, text_value, message_id) AS (
    SELECT device_id, 'V0', event_time, soil_moisture, NULL, tick_id FROM readings
    UNION ALL SELECT device_id, 'V1', event_time, if(probe_fault, -999, soil_temp), NULL, tick_id FROM readings
    UNION ALL SELECT device_id, 'V2', event_time, air_temp, NULL, poll_id FROM weather
    UNION ALL SELECT device_id, 'V6', event_time, air_humidity, NULL, poll_id FROM weather
    UNION ALL SELECT device_id, 'V5', event_time, NULL, description, poll_id FROM weather
)
SELECT * EXCLUDE (message_id)
FROM offers
WHERE number_value IS NOT NULL OR text_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, pin ORDER BY event_time DESC, message_id DESC) = 1
