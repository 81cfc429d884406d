WITH unlabelled AS (SELECT *, 0 AS pool FROM $fields)
SELECT row_id, need_score, pump_status, irrigation_volume FROM $labelling
