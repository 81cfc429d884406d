-- All of merge_sources but the categories, which are random.
WITH filled AS (
    SELECT
        * REPLACE (
            coalesce(tmean, median(tmean) OVER (PARTITION BY site_id)) AS tmean,
            coalesce(tmin, median(tmin) OVER (PARTITION BY site_id)) AS tmin,
            coalesce(tmax, median(tmax) OVER (PARTITION BY site_id)) AS tmax,
            coalesce(humidite, median(humidite) OVER (PARTITION BY site_id)) AS humidite,
            coalesce(soil_temp, median(soil_temp) OVER (PARTITION BY site_id)) AS soil_temp,
            coalesce(soil_moisture, median(soil_moisture) OVER (PARTITION BY site_id)) AS soil_moisture
        )
    FROM $combined_rows
)
SELECT * FROM filled WHERE obs_date IS NOT NULL AND tmean IS NOT NULL
