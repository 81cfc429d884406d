WITH silences AS (
    SELECT
        device_id,
        last_time AS silent_from,
        lead(first_time) OVER (PARTITION BY device_id ORDER BY first_time) AS silent_until
    FROM $device_sessions_stream
    QUALIFY silent_until IS NOT NULL
)
SELECT
    s.device_id,
    silent_from,
    silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS duration_seconds,
    count(DISTINCT poll_id) AS n_polls,
    count(DISTINCT poll_id) FILTER (NOT wifi_ok) AS n_wifi_down,
    CASE WHEN n_wifi_down > 0 THEN 'wifi_down' WHEN n_polls > 0 THEN 'sensor_silent' ELSE 'no_contact' END AS cause
FROM silences AS s
LEFT JOIN weather_polls AS p ON p.device_id = s.device_id AND event_time > silent_from AND event_time < silent_until
GROUP BY s.device_id, silent_from, silent_until
