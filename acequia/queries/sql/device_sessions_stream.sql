WITH gaps AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) AS gap
    FROM $sensor_convert_stream
    WINDOW timeline AS (PARTITION BY device_id ORDER BY event_time, tick_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY device_id ORDER BY event_time, tick_id) AS outages
    FROM gaps
)
SELECT device_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n_ticks
FROM numbered
GROUP BY device_id, outages
