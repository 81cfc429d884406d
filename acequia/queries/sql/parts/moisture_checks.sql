-- The moisture check of each site of the table "unconverted".
WITH judged AS (
    SELECT site_id, eto, coalesce(max(soil_moisture) OVER (PARTITION BY site_id) < 10, false) AS is_fraction,
        $percent_moisture AS moisture
    FROM unconverted
), limited AS (
    SELECT *, CASE WHEN moisture < 10 THEN 10 WHEN moisture > 70 THEN 70 ELSE moisture END AS x FROM judged
)
SELECT
    site_id,
    count(x) AS n_values,
    is_fraction,
    count(DISTINCT x) AS n_distinct,
    stddev_samp(x) AS sample_deviation,
    coalesce(sample_deviation < 1, false) OR n_distinct < 20 AS near_constant,
    avg(eto) AS mean_eto
FROM limited
GROUP BY site_id, is_fraction
