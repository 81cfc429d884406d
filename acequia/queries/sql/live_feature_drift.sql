WITH cells AS (
    UNPIVOT $sensor_convert_stream ON soil_moisture, soil_temp INTO NAME column_name VALUE x
), scaler AS (
    SELECT unnest(features) AS column_name, unnest(scaler_means) AS centre, unnest(scaler_scales) AS spread
    FROM $newest_model
)
SELECT
    device_id,
    column_name AS feature,
    count(*) AS n_values,
    count(*) FILTER (x < low OR x > high) AS n_out_of_range,
    avg(x) AS mean_value,
    (mean_value - centre) / spread AS mean_z,
    coalesce(stddev_samp(x) < 1, false) OR count(DISTINCT x) < 20 AS near_constant
FROM cells JOIN scaler USING (column_name) JOIN $valid_ranges USING (column_name)
GROUP BY device_id, column_name, centre, spread
