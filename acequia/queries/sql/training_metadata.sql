WITH summary AS (
    SELECT
        count(*) AS n_total,
        (round(count(*) FILTER (pump_status = 0) / 5) + round(count(*) FILTER (pump_status = 1) / 5))::BIGINT AS n_test,
        [avg(eto), avg(vpd), avg(soil_moisture), avg(soil_temp), avg(categorie)] AS scaler_means,
        [stddev_pop(eto), stddev_pop(vpd), stddev_pop(soil_moisture), stddev_pop(soil_temp), stddev_pop(categorie)]
            AS deviations
    FROM $training_clean
)
SELECT
    n_total,
    n_total - n_test AS n_train,
    n_test,
    ['eto', 'vpd', 'soil_moisture', 'soil_temp', 'categorie'] AS features,
    5 AS n_features,
    ['pump_status', 'irrigation_volume'] AS outputs,
    scaler_means,
    [coalesce(nullif(deviation, 0), 1) FOR deviation IN deviations] AS scaler_scales
FROM summary
