WITH filled AS (
    SELECT
        row_id,
        coalesce(eto, median(eto) OVER ()) AS eto,
        coalesce(vpd, median(vpd) OVER ()) AS vpd,
        coalesce(soil_moisture, median(soil_moisture) OVER ()) AS soil_moisture,
        coalesce(soil_temp, median(soil_temp) OVER ()) AS soil_temp,
        coalesce(categorie, trunc(median(categorie::DOUBLE) OVER ())::INTEGER) AS categorie,
        pump_status,
        irrigation_volume
    FROM $labelled
)
SELECT * REPLACE (CASE WHEN pump_status = 0 THEN 0 ELSE irrigation_volume END AS irrigation_volume)
FROM filled
WHERE pump_status IN (0, 1) AND eto + vpd + soil_moisture + soil_temp + categorie + filled.irrigation_volume IS NOT NULL
