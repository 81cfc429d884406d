WITH listed AS (
    SELECT model_id, task, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS name
    FROM model_bundles, unnest(['status', 'volume']) AS tasks(task)
), gains AS (
    SELECT
        model_id,
        task,
        name AS feature,
        count(node_id) AS n_splits,
        coalesce(avg(gain), 0) AS mean_gain,
        coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id, task), 0), 0) AS importance
    FROM listed LEFT JOIN (FROM $tree_nodes WHERE NOT is_leaf) USING (model_id, task, feature)
    GROUP BY model_id, task, name
)
SELECT
    *,
    (row_number() OVER (PARTITION BY model_id, task ORDER BY importance DESC, feature))::INTEGER AS importance_rank
FROM gains
