WITH errors AS (
    SELECT model_id, irrigation_volume, predicted_volume - irrigation_volume AS miss FROM $scored_by_all
)
SELECT
    model_id,
    count(miss) AS n_rows,
    1 - avg(miss * miss) / nullif(var_pop(irrigation_volume), 0) AS r2,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM model_bundles LEFT JOIN errors USING (model_id)
GROUP BY model_id
