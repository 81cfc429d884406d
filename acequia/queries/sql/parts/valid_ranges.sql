-- The valid range of each column.
FROM (
    VALUES
        ('tmean', 5e0, 45e0), ('tmin', 0, 40), ('tmax', 10, 50), ('humidite', 20, 95), ('ra', 10, 45),
        ('eto', 0.5e0, 12), ('vpd', 0.1e0, 5), ('soil_temp', 5, 40), ('soil_moisture', 10, 70),
        ('categorie', 1, 3), ('irrigation_volume', 0, 15)
) AS valid_ranges(column_name, low, high)
