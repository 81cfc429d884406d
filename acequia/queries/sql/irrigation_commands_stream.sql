WITH signals AS (
    SELECT device_id, 'model' AS actuator, tick_id AS message_id, event_time, predicted_status = 1 AS is_on
    FROM $live_decisions_stream
    UNION ALL
    SELECT device_id, 'manual', event_id, event_time, setting_value = 1 FROM $settings WHERE setting = 'manual'
)
FROM signals
QUALIFY is_on <> lag(is_on, 1, false) OVER (PARTITION BY device_id, actuator ORDER BY event_time, message_id)
