-- The rows of the table "decided" with what the grower is told.
SELECT
    *,
    CASE categorie WHEN 1 THEN 'Légumes' WHEN 2 THEN 'Arbres fruitiers' WHEN 3 THEN 'Céréales' ELSE 'Inconnu' END
        AS category_name,
    CASE WHEN predicted_status = 1 THEN 10 * predicted_volume END AS duration_minutes,
    string_split(
        concat_ws(
            ' ',
            CASE WHEN eto > 4 THEN 'eto_high' WHEN eto < 2 THEN 'eto_low' END,
            CASE WHEN vpd > 0.35e0 THEN 'vpd_high' WHEN vpd < 0.15e0 THEN 'vpd_low' END,
            CASE
                WHEN soil_moisture < 45 THEN 'soil_dry'
                WHEN soil_moisture > 65 THEN 'soil_wet'
                WHEN soil_moisture BETWEEN 50 AND 60 THEN 'soil_optimal'
            END,
            CASE WHEN soil_temp < 8 THEN 'soil_cold' WHEN soil_temp > 18 THEN 'soil_warm' END,
            CASE
                WHEN predicted_status = 0 THEN 'no_irrigation'
                WHEN predicted_volume > 8 THEN 'irrigation_heavy'
                WHEN predicted_volume > 4 THEN 'irrigation_moderate'
                ELSE 'irrigation_light'
            END
        ),
        ' '
    ) AS advice
FROM decided
