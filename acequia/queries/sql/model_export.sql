WITH nodes AS MATERIALIZED $tree_nodes
SELECT
    n.model_id,
    n.task,
    n.tree_index,
    n.node_id,
    n.is_leaf,
    n.feature,
    round(n.threshold, 6)::FLOAT AS threshold,
    round(n.leaf_value, 6)::FLOAT AS leaf_value,
    coalesce(min(child.node_id), 0) AS left_id,
    coalesce(max(child.node_id), 0) AS right_id
FROM nodes AS n
LEFT JOIN nodes AS child
    ON child.model_id = n.model_id AND child.task = n.task AND child.tree_index = n.tree_index
    AND child.route <> '' AND child.route[:-2] = n.route
GROUP BY ALL
