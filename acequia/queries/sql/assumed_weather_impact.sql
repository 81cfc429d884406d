WITH weather AS (
    SELECT site_id, obs_date, eto, vpd FROM $evapotranspiration_daily QUALIFY $is_latest_of_day
), cases AS MATERIALIZED (
    FROM (SELECT *, $event_day AS obs_date FROM $categorised_readings WHERE categorie <> 0)
    JOIN weather USING (site_id, obs_date)
), models AS $newest_model, nodes AS $tree_nodes
SELECT
    site_id,
    count(*) AS n_ticks,
    count(*) FILTER (assumed.predicted_status > actual.predicted_status) AS n_needless_on,
    count(*) FILTER (assumed.predicted_status < actual.predicted_status) AS n_missed_on,
    avg(assumed.predicted_volume) AS assumed_depth_mm,
    avg(actual.predicted_volume) AS real_depth_mm
FROM cases
JOIN $decisions AS actual USING (case_id)
JOIN $live_decisions_stream AS assumed USING (tick_id)
GROUP BY site_id
