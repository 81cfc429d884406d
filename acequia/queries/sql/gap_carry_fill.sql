WITH filled AS (
    SELECT
        row_id,
        site_id,
        obs_date,
        list_count([tmean, tmin, tmax, humidite, soil_temp, soil_moisture]) AS n_known,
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
            last_value(soil_temp IGNORE NULLS) OVER earlier, first_value(soil_temp IGNORE NULLS) OVER later
        ) AS soil_temp,
        coalesce(
            last_value(soil_moisture IGNORE NULLS) OVER earlier, first_value(soil_moisture IGNORE NULLS) OVER later
        ) AS soil_moisture
    FROM $weather
    WHERE obs_date IS NOT NULL
    WINDOW
        earlier AS (PARTITION BY site_id ORDER BY obs_date, row_id ROWS UNBOUNDED PRECEDING),
        later AS (PARTITION BY site_id ORDER BY obs_date, row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT
    * EXCLUDE (n_known),
    (list_count([tmean, tmin, tmax, humidite, soil_temp, soil_moisture]) - n_known)::INTEGER AS n_filled
FROM filled
