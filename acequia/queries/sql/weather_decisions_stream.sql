WITH weather AS (
    FROM $evapotranspiration_daily QUALIFY $is_latest_of_day
), judged AS MATERIALIZED (
    SELECT
        t.*,
        eto,
        vpd,
        CASE
            WHEN soil_moisture + soil_temp IS NULL THEN 'sensor_fault'
            WHEN categorie = 0 THEN 'no_category'
            WHEN eto + vpd IS NULL THEN 'no_weather'
            ELSE 'scored'
        END AS outcome,
        coalesce(deployed.model_id, (SELECT max(model_id) FROM model_bundles)) AS chosen
    FROM (SELECT *, $event_day AS obs_date FROM $categorised_readings) AS t
    LEFT JOIN weather USING (site_id, obs_date)
    LEFT JOIN (FROM sites SEMI JOIN model_bundles USING (model_id)) AS deployed USING (site_id)
), cases AS (FROM judged WHERE outcome = 'scored'), models AS (FROM model_bundles), nodes AS $tree_nodes
SELECT tick_id, device_id, event_time, eto, vpd, outcome, model_id, predicted_status, predicted_volume
FROM judged LEFT JOIN $decisions AS d ON d.case_id = judged.case_id AND d.model_id = chosen
