WITH kept AS (
    FROM $fields QUALIFY $is_latest_of_day
), calendar AS (
    SELECT site_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM kept
    GROUP BY site_id
), bracketed AS (
    SELECT
        *,
        last_value(y IGNORE NULLS) OVER earlier AS y0,
        max(obs_date) FILTER (y IS NOT NULL) OVER earlier AS d0,
        first_value(y IGNORE NULLS) OVER later AS y1,
        min(obs_date) FILTER (y IS NOT NULL) OVER later AS d1,
        coalesce(y, y0 + (y1 - y0) * (obs_date - d0) / (d1 - d0), y0, y1) AS filled
    FROM (FROM calendar LEFT JOIN kept USING (site_id, obs_date))
    UNPIVOT INCLUDE NULLS (y FOR column_name IN (tmean, tmin, tmax, humidite, ra, eto, vpd, soil_temp, soil_moisture))
    WINDOW
        earlier AS (PARTITION BY site_id, column_name ORDER BY obs_date ROWS UNBOUNDED PRECEDING),
        later AS (PARTITION BY site_id, column_name ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT
    site_id,
    obs_date,
    row_id IS NOT NULL AS observed,
    max(filled) FILTER (column_name = 'tmean') AS tmean,
    max(filled) FILTER (column_name = 'tmin') AS tmin,
    max(filled) FILTER (column_name = 'tmax') AS tmax,
    max(filled) FILTER (column_name = 'humidite') AS humidite,
    max(filled) FILTER (column_name = 'ra') AS ra,
    max(filled) FILTER (column_name = 'eto') AS eto,
    max(filled) FILTER (column_name = 'vpd') AS vpd,
    max(filled) FILTER (column_name = 'soil_temp') AS soil_temp,
    max(filled) FILTER (column_name = 'soil_moisture') AS soil_moisture
FROM bracketed
GROUP BY site_id, obs_date, row_id
