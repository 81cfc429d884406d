WITH decided AS (
    SELECT d.*, predicted_status = 1 AS model_on, coalesce(setting_value = 1, false) AS manual_on
    FROM $live_decisions_stream AS d
    ASOF LEFT JOIN (FROM $settings_in_force WHERE setting = 'manual') USING (device_id, event_time)
)
SELECT
    device_id,
    count(*) AS n_decisions,
    count(*) FILTER (suspect) AS n_suspect,
    count(*) FILTER (model_on) AS n_model_on,
    count(*) FILTER (manual_on AND NOT model_on) AS n_overruled,
    count(*) FILTER (manual_on AND model_on) AS n_doubled,
    n_overruled / nullif(n_decisions - n_model_on, 0) AS overruled_share
FROM decided
GROUP BY device_id
