WITH cases AS (SELECT *, row_id AS case_id FROM $labelled), models AS $newest_model, nodes AS $tree_nodes,
visits AS (
    SELECT task, tree_index, node_id, count(*) AS n_rows FROM $reached_leaves GROUP BY ALL
)
SELECT
    task,
    tree_index,
    node_id,
    leaf_value,
    nullif(low[1], '-inf'::DOUBLE) * scaler_scales[1] + scaler_means[1] AS eto_from,
    nullif(high[1], 'inf'::DOUBLE) * scaler_scales[1] + scaler_means[1] AS eto_below,
    nullif(low[2], '-inf'::DOUBLE) * scaler_scales[2] + scaler_means[2] AS vpd_from,
    nullif(high[2], 'inf'::DOUBLE) * scaler_scales[2] + scaler_means[2] AS vpd_below,
    nullif(low[3], '-inf'::DOUBLE) * scaler_scales[3] + scaler_means[3] AS soil_moisture_from,
    nullif(high[3], 'inf'::DOUBLE) * scaler_scales[3] + scaler_means[3] AS soil_moisture_below,
    nullif(low[4], '-inf'::DOUBLE) * scaler_scales[4] + scaler_means[4] AS soil_temp_from,
    nullif(high[4], 'inf'::DOUBLE) * scaler_scales[4] + scaler_means[4] AS soil_temp_below,
    nullif(low[5], '-inf'::DOUBLE) * scaler_scales[5] + scaler_means[5] AS categorie_from,
    nullif(high[5], 'inf'::DOUBLE) * scaler_scales[5] + scaler_means[5] AS categorie_below,
    coalesce(n_rows, 0) AS n_rows
FROM nodes JOIN models USING (model_id) LEFT JOIN visits USING (task, tree_index, node_id)
WHERE is_leaf
