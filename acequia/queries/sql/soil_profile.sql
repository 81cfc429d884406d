WITH logs AS (
    SELECT * REPLACE (coalesce(nullif(lower(trim(soil_type, ' ')), ''), 'unknown') AS soil_type) FROM $soil
)
SELECT soil_type, column_name, count(x) AS n_values, min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
FROM logs
UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (soil_temp, soil_moisture, soil_ph, soil_ec, nitrogen, phosphorus, potassium)
)
GROUP BY soil_type, column_name
