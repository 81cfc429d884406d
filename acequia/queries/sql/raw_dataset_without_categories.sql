-- All of raw_to_dataset but the categories, which are random, and the volumes that follow from them.
WITH w AS (
    SELECT * REPLACE ($percent_moisture AS soil_moisture) FROM $weather_collect
), s AS (
    SELECT * REPLACE ($percent_moisture AS soil_moisture) FROM (FROM $soil QUALIFY $is_latest_of_day)
), t AS (
    SELECT * REPLACE ($percent_moisture AS soil_moisture) FROM (FROM $station_collect QUALIFY $is_latest_of_day)
), combined AS (
    SELECT
        site_id,
        obs_date,
        coalesce(w.tmean, t.tmean) AS tmean,
        coalesce(w.tmin, t.tmin) AS tmin,
        coalesce(w.tmax, t.tmax) AS tmax,
        coalesce(w.humidite, t.humidite) AS humidite,
        coalesce(w.ra, t.ra) AS ra,
        coalesce(w.eto, t.eto) AS eto,
        coalesce(w.vpd, t.vpd) AS vpd,
        coalesce(w.soil_temp, s.soil_temp, t.soil_temp) AS soil_temp,
        coalesce(w.soil_moisture, s.soil_moisture, t.soil_moisture) AS soil_moisture,
        0 AS row_id,
        1 AS categorie
    FROM w FULL JOIN s USING (site_id, obs_date) FULL JOIN t USING (site_id, obs_date)
), merged AS (
    SELECT
        * REPLACE (
            coalesce(tmean, median(tmean) OVER (PARTITION BY site_id)) AS tmean,
            coalesce(tmin, median(tmin) OVER (PARTITION BY site_id)) AS tmin,
            coalesce(tmax, median(tmax) OVER (PARTITION BY site_id)) AS tmax,
            coalesce(humidite, median(humidite) OVER (PARTITION BY site_id)) AS humidite,
            coalesce(soil_temp, median(soil_temp) OVER (PARTITION BY site_id)) AS soil_temp,
            coalesce(soil_moisture, median(soil_moisture) OVER (PARTITION BY site_id)) AS soil_moisture
        )
    FROM combined
), unconverted AS (
    FROM merged WHERE tmean IS NOT NULL
)
SELECT * EXCLUDE (row_id, categorie, irrigation_volume) FROM $finalising
