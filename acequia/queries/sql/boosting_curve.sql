WITH cases AS (
    SELECT *, row_id AS case_id
    FROM $labelled
    WHERE pump_status IN (0, 1) AND eto + vpd + soil_moisture + soil_temp + categorie + irrigation_volume IS NOT NULL
), models AS $newest_model, nodes AS $tree_nodes, ensembles AS (
    SELECT 'status' AS task, status_base AS base, len(status_trees) AS length FROM models
    UNION ALL SELECT 'volume', volume_base, len(volume_trees) FROM models
), terms AS (
    SELECT case_id, task, tree_index + 1 AS n_trees, leaf_value AS term FROM $reached_leaves
    UNION ALL SELECT case_id, task, 0, base FROM cases, ensembles
), sums AS (
    SELECT *, sum(term) OVER (PARTITION BY case_id, task ORDER BY n_trees) AS s FROM terms JOIN cases USING (case_id)
)
SELECT
    task,
    n_trees::INTEGER AS n_trees,
    CASE task
        WHEN 'status' THEN avg(ln(1 + exp(CASE pump_status WHEN 1 THEN -s ELSE s END)))
        ELSE sqrt(avg(pow(s - irrigation_volume, 2)))
    END AS loss
FROM (SELECT task, unnest(range(length + 1)) AS n_trees FROM ensembles) LEFT JOIN sums USING (task, n_trees)
GROUP BY task, n_trees
