-- Of the events for a device and setting at the same time, the last.
FROM $settings
QUALIFY row_number() OVER (PARTITION BY device_id, setting, event_time ORDER BY event_id DESC) = 1
