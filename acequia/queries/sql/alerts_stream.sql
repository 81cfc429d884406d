SELECT 'probe_disconnected' AS alert_type, tick_id AS message_id, device_id, event_time
FROM sensor_ticks WHERE probe_temp = -127
UNION
SELECT 'echo_timeout', tick_id, device_id, event_time FROM level_ticks WHERE coalesce(echo_us, 0) = 0
UNION
SELECT 'distance_out_of_range', tick_id, device_id, event_time
FROM level_ticks WHERE nullif(echo_us, 0) * 0.0343e0 / 2 NOT BETWEEN 2 AND 400
UNION
SELECT outcome, poll_id, device_id, event_time FROM $current_weather_parse WHERE outcome <> 'ok'
