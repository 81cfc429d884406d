-- The rows of the table "unrepaired" after the four physical rules, with their flags.
WITH ordered AS (
    SELECT
        * REPLACE (CASE WHEN tmin > tmean OR tmean > tmax THEN (tmin + tmax) / 2 ELSE tmean END AS tmean),
        coalesce(u.tmin > u.tmean OR u.tmean > u.tmax, false) AS tmean_repaired
    FROM unrepaired AS u
), expected AS (
    SELECT
        *,
        $eto_formula AS e,
        $vpd_formula AS v,
        CASE WHEN e < 0.5e0 THEN 0.5e0 WHEN e > 12 THEN 12 ELSE e END AS expected_eto,
        CASE WHEN v < 0.1e0 THEN 0.1e0 WHEN v > 5 THEN 5 ELSE v END AS expected_vpd,
        coalesce(abs(eto - expected_eto) > 3, false) AS eto_repaired,
        coalesce(abs(vpd - expected_vpd) > 1.5e0, false) AS vpd_repaired,
        coalesce(abs(soil_temp - tmean) > 10, false) AS soil_temp_repaired
    FROM ordered
)
SELECT
    * EXCLUDE (e, v, expected_eto, expected_vpd) REPLACE (
        CASE WHEN eto_repaired THEN expected_eto ELSE eto END AS eto,
        CASE WHEN vpd_repaired THEN expected_vpd ELSE vpd END AS vpd,
        CASE WHEN soil_temp_repaired THEN least(greatest(tmean, 5), 40) ELSE soil_temp END AS soil_temp
    )
FROM expected
