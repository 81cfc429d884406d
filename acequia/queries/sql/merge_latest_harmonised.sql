WITH w AS (
    SELECT * REPLACE ($percent_moisture AS soil_moisture) FROM (FROM $weather QUALIFY $is_latest_of_day)
), s AS (
    SELECT * REPLACE ($percent_moisture AS soil_moisture) FROM (FROM $soil QUALIFY $is_latest_of_day)
), t AS (
    SELECT * REPLACE ($percent_moisture AS soil_moisture) FROM (FROM $stations QUALIFY $is_latest_of_day)
)
SELECT
    site_id,
    obs_date,
    coalesce(w.tmean, t.tmean) AS tmean,
    coalesce(w.tmin, t.tmin) AS tmin,
    coalesce(w.tmax, t.tmax) AS tmax,
    coalesce(w.humidite, t.humidite) AS humidite,
    coalesce(w.soil_temp, s.soil_temp, t.soil_temp) AS soil_temp,
    coalesce(w.soil_moisture, s.soil_moisture, t.soil_moisture) AS soil_moisture,
    eto,
    categorie,
    CASE WHEN w.tmean IS NOT NULL THEN 'weather' WHEN t.tmean IS NOT NULL THEN 'station' END AS tmean_source,
    CASE
        WHEN w.soil_moisture IS NOT NULL THEN 'weather'
        WHEN s.soil_moisture IS NOT NULL THEN 'soil'
        WHEN t.soil_moisture IS NOT NULL THEN 'station'
    END AS moisture_source
FROM w FULL JOIN s USING (site_id, obs_date) FULL JOIN t USING (site_id, obs_date)
