WITH unrepaired AS $fields
SELECT
    site_id,
    count(*) AS n_rows,
    count(*) FILTER (tmean_repaired) AS n_tmean,
    count(*) FILTER (eto_repaired) AS n_eto,
    count(*) FILTER (vpd_repaired) AS n_vpd,
    count(*) FILTER (soil_temp_repaired) AS n_soil_temp,
    n_tmean + n_eto + n_vpd + n_soil_temp AS n_corrections,
    count(*) FILTER (tmean_repaired OR eto_repaired OR vpd_repaired OR soil_temp_repaired) AS n_rows_affected,
    n_rows_affected / n_rows AS affected_share
FROM $repair
GROUP BY site_id
