WITH readings AS (
    SELECT DISTINCT
        tick_id,
        device_id,
        event_time,
        nullif(echo_us, 0) * 0.0343e0 / 2 AS distance_cm,
        CASE
            WHEN cmd1 = 1 OR cmd2 = 1 THEN 'command'
            WHEN distance_cm IS NULL THEN 'timeout'
            WHEN distance_cm < 2 OR distance_cm > 400 THEN 'out_of_range'
            WHEN distance_cm > 7.5 THEN 'refill'
            ELSE 'level_ok'
        END AS reason
    FROM level_ticks
)
SELECT
    *,
    coalesce(last_value(nullif(reason, 'command') IGNORE NULLS) OVER timeline = 'refill', false) AS m1_on,
    reason = 'command' AS m2_on
FROM readings
WINDOW timeline AS (PARTITION BY device_id ORDER BY event_time, tick_id)
