WITH states AS (
    UNPIVOT $tank_pump_control_stream ON m1_on AS 'm1', m2_on AS 'm2' INTO NAME pump VALUE is_on
), numbered AS (
    -- The ticks of a run and the tick that stops it have the same number of off ticks before them.
    SELECT *, count(*) FILTER (NOT is_on) OVER earlier AS run
    FROM states
    WINDOW earlier AS (
        PARTITION BY device_id, pump ORDER BY event_time, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    device_id,
    pump,
    first(tick_id ORDER BY event_time, tick_id) AS start_tick_id,
    min(event_time) AS start_time,
    max(event_time) FILTER (NOT is_on) AS stop_time,
    max(reason) FILTER (NOT is_on) AS stop_reason,
    count(*) FILTER (is_on) AS n_ticks,
    (epoch_us(stop_time) - epoch_us(start_time)) / 1e6 AS duration_seconds
FROM numbered
GROUP BY device_id, pump, run
HAVING n_ticks > 0
