SELECT
    row_id,
    coalesce((eto - avg(eto) OVER ()) / nullif(stddev_pop(eto) OVER (), 0), 0)
        AS z_eto,
    coalesce((vpd - avg(vpd) OVER ()) / nullif(stddev_pop(vpd) OVER (), 0), 0)
        AS z_vpd,
    coalesce((soil_moisture - avg(soil_moisture) OVER ()) / nullif(stddev_pop(soil_moisture) OVER (), 0), 0)
        AS z_soil_moisture,
    coalesce((soil_temp - avg(soil_temp) OVER ()) / nullif(stddev_pop(soil_temp) OVER (), 0), 0)
        AS z_soil_temp,
    coalesce((categorie - avg(categorie) OVER ()) / nullif(stddev_pop(categorie) OVER (), 0), 0)
        AS z_categorie
FROM $training_clean
