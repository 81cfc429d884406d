-- The dataset made of the table "unconverted". With eto at least 0.5, its labels need no repair.
WITH unrepaired AS $conversion, unlabelled AS (SELECT *, 0 AS pool FROM $repair)
SELECT row_id, site_id, obs_date, tmean, tmin, tmax, humidite, ra, eto, vpd, soil_temp, soil_moisture, categorie,
    pump_status, irrigation_volume
FROM $labelling
