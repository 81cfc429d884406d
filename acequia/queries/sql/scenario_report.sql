WITH cases(case_id, eto, vpd, soil_moisture, soil_temp, categorie) AS (
    VALUES
        (1, 5.2e0, 0.42e0, 48e0, 16.5e0, 2), (2, 2.8e0, 0.22e0, 58, 12, 2), (3, 6.5e0, 0.55e0, 35, 20, 2),
        (4, 1.5e0, 0.12e0, 70, 10, 2), (5, 1.2e0, 0.15e0, 62, 5, 2), (6, 4, 0.3e0, 52, 15, 1),
        (7, 2.5e0, 0.2e0, 55, 11, 3), (8, 8, 0.65e0, 30, 25, 1)
), models AS (FROM model_bundles), nodes AS $tree_nodes, decided AS (FROM cases JOIN $decisions USING (case_id))
SELECT model_id, case_id AS scenario, category_name, predicted_status, confidence, volume_raw, predicted_volume,
    duration_minutes, advice
FROM $explanations
