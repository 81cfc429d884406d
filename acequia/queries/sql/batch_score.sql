WITH cases AS (SELECT *, row_id AS case_id FROM $labelled), models AS $newest_model, nodes AS $tree_nodes
SELECT row_id, (SELECT model_id FROM models) AS model_id, p_on, predicted_status, confidence, volume_raw,
    predicted_volume
FROM cases LEFT JOIN $decisions USING (case_id)
