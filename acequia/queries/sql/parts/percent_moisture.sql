-- soil_moisture in percent, judged by the greatest value of its site.
soil_moisture * CASE WHEN max(soil_moisture) OVER (PARTITION BY site_id) < 10 THEN 100 ELSE 1 END
