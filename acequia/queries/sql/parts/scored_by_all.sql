-- Each labelled record that has all features, once with the decision of each model.
WITH cases AS (SELECT *, row_id AS case_id FROM $labelled), models AS (FROM model_bundles), nodes AS $tree_nodes
FROM cases JOIN $decisions USING (case_id)
