SELECT
    site_id,
    count(*) - count(p_on) AS n_unscored,
    count(*) FILTER (predicted_status = 1) AS n_on,
    count(*) FILTER (predicted_status = 0) AS n_off,
    100 * n_on / nullif(n_on + n_off, 0) AS on_pct,
    coalesce(avg(predicted_volume) FILTER (predicted_status = 1), 0) AS mean_volume,
    coalesce(max(predicted_volume) FILTER (predicted_status = 1), 0) AS max_volume
FROM $batch_score JOIN labelled_days USING (row_id)
GROUP BY site_id
