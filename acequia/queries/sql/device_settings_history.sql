WITH changes AS (
    FROM $settings
    WINDOW timeline AS (PARTITION BY device_id, setting ORDER BY event_time, event_id)
    QUALIFY setting_value IS DISTINCT FROM lag(setting_value) OVER timeline
)
SELECT event_id, device_id, setting, setting_value, event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY device_id, setting ORDER BY event_time, event_id) AS valid_to
FROM changes
