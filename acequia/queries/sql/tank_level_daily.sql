WITH readings AS (
    SELECT *, CASE WHEN distance_cm BETWEEN 2 AND 400 THEN distance_cm END AS cm FROM $tank_pump_control_stream
)
SELECT
    device_id,
    $event_day AS obs_date,
    count(*) - count(distance_cm) AS n_timeout,
    count(distance_cm) - count(cm) AS n_out_of_range,
    count(cm) AS n_valid,
    count(*) FILTER (cm > 7.5) AS n_low,
    min(cm) AS min_cm,
    avg(cm) AS mean_cm,
    max(cm) AS max_cm,
    last(cm ORDER BY event_time, tick_id) FILTER (cm IS NOT NULL) AS last_cm
FROM readings
GROUP BY ALL
