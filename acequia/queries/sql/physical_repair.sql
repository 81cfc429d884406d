WITH unrepaired AS $fields
SELECT row_id, tmean, eto, vpd, soil_temp, tmean_repaired, eto_repaired, vpd_repaired, soil_temp_repaired
FROM $repair
