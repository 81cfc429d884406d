-- Every node of every stored tree. Standardised features reach it if low[i] <= z[i] < high[i].
WITH RECURSIVE trees AS (
    SELECT model_id, features, 'status' AS task, generate_subscripts(status_trees, 1) - 1 AS tree_index,
        unnest(status_trees) AS tree
    FROM model_bundles
    UNION ALL
    SELECT model_id, features, 'volume', generate_subscripts(volume_trees, 1) - 1, unnest(volume_trees)
    FROM model_bundles
), walk AS (
    SELECT model_id, features, task, tree_index, '' AS route, tree::JSON AS node,
        ['-inf'::DOUBLE FOR name IN features] AS low, ['inf'::DOUBLE FOR name IN features] AS high
    FROM trees
    UNION ALL
    SELECT model_id, features, task, tree_index, route || side, node -> ('/children/' || side),
        [CASE WHEN side = 1 AND i = feature THEN greatest(low[i + 1], cut) ELSE low[i + 1] END FOR i IN range(5)],
        [CASE WHEN side = 0 AND i = feature THEN least(high[i + 1], cut) ELSE high[i + 1] END FOR i IN range(5)]
    FROM (SELECT *, $split_feature AS feature, (node ->> 'split_condition')::DOUBLE AS cut FROM walk),
        range(2) AS sides(side)
    WHERE cut IS NOT NULL
)
SELECT
    model_id,
    task,
    tree_index::INTEGER AS tree_index,
    (row_number() OVER (PARTITION BY model_id, task, tree_index ORDER BY route) - 1)::INTEGER AS node_id,
    json_exists(node, 'leaf') AS is_leaf,
    $split_feature AS feature,
    coalesce((node ->> 'split_condition')::DOUBLE, 0) AS threshold,
    coalesce((node ->> 'leaf')::DOUBLE, 0) AS leaf_value,
    (node ->> 'gain')::DOUBLE AS gain,
    route,
    low,
    high
FROM walk
