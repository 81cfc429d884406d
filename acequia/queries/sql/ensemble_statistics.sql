WITH sizes AS (
    SELECT model_id, task, tree_index, count(*) AS n, count(*) FILTER (is_leaf) AS leaves, max(len(route)) AS height
    FROM $tree_nodes
    GROUP BY ALL
)
SELECT
    model_id,
    task,
    count(*) AS n_trees,
    sum(n)::BIGINT AS n_nodes,
    sum(leaves)::BIGINT AS n_leaves,
    max(n) AS max_tree_nodes,
    max(height)::INTEGER AS max_depth,
    2 * count(*) AS flash_kb
FROM sizes
GROUP BY ALL
