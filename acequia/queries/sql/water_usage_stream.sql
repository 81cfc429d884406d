WITH totals AS (
    SELECT device_id, $event_day AS usage_date, count(*) AS n_decisions, sum(predicted_status)::BIGINT AS n_on,
        avg(predicted_volume) AS depth_mm
    FROM $live_decisions_stream
    GROUP BY ALL
), surfaces AS (
    SELECT device_id, $event_day AS usage_date, last(setting_value ORDER BY event_time, event_id) AS surface_m2
    FROM $settings
    WHERE setting = 'surface'
    GROUP BY ALL
)
SELECT totals.*, surface_m2, CASE WHEN surface_m2 > 0 THEN depth_mm * surface_m2 END AS litres
FROM totals ASOF LEFT JOIN surfaces USING (device_id, usage_date)
