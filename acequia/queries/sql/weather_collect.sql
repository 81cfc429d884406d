WITH derived AS (
    SELECT p.*, landed_at, ra, $eto_formula AS eto, $vpd_formula AS vpd
    FROM $weather_response_parse AS p
    JOIN landed_files USING (file_id)
    LEFT JOIN $radiation AS r ON r.site_id = p.site_id AND r.day_of_year = dayofyear(p.obs_date)
)
SELECT
    site_id,
    obs_date,
    file_id,
    coalesce(
        last_value(tmean IGNORE NULLS) OVER earlier, first_value(tmean IGNORE NULLS) OVER later
    ) AS tmean,
    coalesce(
        last_value(tmin IGNORE NULLS) OVER earlier, first_value(tmin IGNORE NULLS) OVER later
    ) AS tmin,
    coalesce(
        last_value(tmax IGNORE NULLS) OVER earlier, first_value(tmax IGNORE NULLS) OVER later
    ) AS tmax,
    coalesce(
        last_value(humidite IGNORE NULLS) OVER earlier, first_value(humidite IGNORE NULLS) OVER later
    ) AS humidite,
    coalesce(
        last_value(ra IGNORE NULLS) OVER earlier, first_value(ra IGNORE NULLS) OVER later
    ) AS ra,
    coalesce(
        last_value(eto IGNORE NULLS) OVER earlier, first_value(eto IGNORE NULLS) OVER later
    ) AS eto,
    coalesce(
        last_value(vpd IGNORE NULLS) OVER earlier, first_value(vpd IGNORE NULLS) OVER later
    ) AS vpd,
    coalesce(
        last_value(soil_temp IGNORE NULLS) OVER earlier, first_value(soil_temp IGNORE NULLS) OVER later
    ) AS soil_temp,
    coalesce(
        last_value(soil_moisture IGNORE NULLS) OVER earlier, first_value(soil_moisture IGNORE NULLS) OVER later
    ) AS soil_moisture
FROM derived
WINDOW
    earlier AS (PARTITION BY file_id ORDER BY obs_date ROWS UNBOUNDED PRECEDING),
    later AS (PARTITION BY file_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY site_id, obs_date ORDER BY landed_at DESC, file_id DESC) = 1
