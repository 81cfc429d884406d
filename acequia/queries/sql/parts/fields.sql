-- The field records with non-finite numbers as null.
SELECT
    * REPLACE (
        CASE WHEN isfinite(tmean) THEN tmean END AS tmean,
        CASE WHEN isfinite(tmin) THEN tmin END AS tmin,
        CASE WHEN isfinite(tmax) THEN tmax END AS tmax,
        CASE WHEN isfinite(humidite) THEN humidite END AS humidite,
        CASE WHEN isfinite(ra) THEN ra END AS ra,
        CASE WHEN isfinite(eto) THEN eto END AS eto,
        CASE WHEN isfinite(vpd) THEN vpd END AS vpd,
        CASE WHEN isfinite(soil_temp) THEN soil_temp END AS soil_temp,
        CASE WHEN isfinite(soil_moisture) THEN soil_moisture END AS soil_moisture
    )
FROM field_days
