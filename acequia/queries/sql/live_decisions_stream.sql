WITH cases AS MATERIALIZED (
    SELECT * REPLACE (if(probe_fault, -999, soil_temp) AS soil_temp), 8.84e0 AS eto, 0.59e0 AS vpd
    FROM $categorised_readings
), models AS $newest_model, nodes AS $tree_nodes
SELECT tick_id, device_id, event_time, soil_moisture, soil_temp, categorie,
    soil_temp = -999 OR categorie = 0 AS suspect, predicted_status, predicted_volume
FROM cases JOIN $decisions USING (case_id)
