WITH cells AS (
    FROM (SELECT * REPLACE (categorie::DOUBLE AS categorie) FROM $fields)
    UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (tmean, tmin, tmax, humidite, ra, eto, vpd, soil_temp, soil_moisture, categorie)
    )
)
SELECT
    column_name,
    count(x) AS n_values,
    count(row_id) - count(x) AS n_missing,
    count(DISTINCT x) AS n_distinct,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    stddev_samp(x) AS sample_deviation,
    median(x) AS median_value
FROM $valid_ranges LEFT JOIN cells USING (column_name)
WHERE column_name <> 'irrigation_volume'
GROUP BY column_name
