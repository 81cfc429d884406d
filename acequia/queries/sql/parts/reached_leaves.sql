-- For each row of the table "cases" and each of the table "models", those of "nodes" that it reaches.
WITH standardised AS (
    SELECT
        case_id,
        model_id,
        (eto - scaler_means[1]) / scaler_scales[1] AS z1,
        (vpd - scaler_means[2]) / scaler_scales[2] AS z2,
        (soil_moisture - scaler_means[3]) / scaler_scales[3] AS z3,
        (soil_temp - scaler_means[4]) / scaler_scales[4] AS z4,
        (categorie - scaler_means[5]) / scaler_scales[5] AS z5
    FROM cases, models
), boxes AS MATERIALIZED (
    SELECT model_id, task, tree_index, node_id, leaf_value,
        low[1] AS low1, low[2] AS low2, low[3] AS low3, low[4] AS low4, low[5] AS low5,
        high[1] AS high1, high[2] AS high2, high[3] AS high3, high[4] AS high4, high[5] AS high5
    FROM nodes
    WHERE is_leaf
)
SELECT case_id, model_id, task, tree_index, node_id, leaf_value
FROM standardised JOIN boxes USING (model_id)
WHERE z1 >= low1 AND z1 < high1
    AND z2 >= low2 AND z2 < high2
    AND z3 >= low3 AND z3 < high3
    AND z4 >= low4 AND z4 < high4
    AND z5 >= low5 AND z5 < high5
