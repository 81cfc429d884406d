-- The rows of the table "unconverted" with their inputs converted, limited and interpolated.
WITH adjusted AS (
    SELECT
        u.* REPLACE (
            CASE WHEN tmean IS NOT NULL THEN least(greatest(tmean, tmin), tmax) END AS tmean,
            CASE
                WHEN near_constant THEN $seasonal_moisture
                WHEN is_fraction THEN soil_moisture * 100
                ELSE soil_moisture
            END AS soil_moisture
        ),
        row_number() OVER (PARTITION BY site_id ORDER BY obs_date, row_id) AS place
    FROM unconverted AS u JOIN $moisture_checks USING (site_id)
), limited AS (
    SELECT *, CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS y
    FROM adjusted
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (tmean, tmin, tmax, humidite, ra, eto, vpd, soil_temp, soil_moisture))
    JOIN $valid_ranges USING (column_name)
), bracketed AS (
    SELECT
        *,
        last_value(y IGNORE NULLS) OVER earlier AS y0,
        max(place) FILTER (y IS NOT NULL) OVER earlier AS p0,
        first_value(y IGNORE NULLS) OVER later AS y1,
        min(place) FILTER (y IS NOT NULL) OVER later AS p1,
        coalesce(y, y0 + (y1 - y0) * (place - p0) / (p1 - p0), y0, y1) AS filled
    FROM limited
    WINDOW
        earlier AS (PARTITION BY site_id, column_name ORDER BY place ROWS UNBOUNDED PRECEDING),
        later AS (PARTITION BY site_id, column_name ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT
    row_id,
    site_id,
    obs_date,
    max(filled) FILTER (column_name = 'tmean') AS tmean,
    max(filled) FILTER (column_name = 'tmin') AS tmin,
    max(filled) FILTER (column_name = 'tmax') AS tmax,
    max(filled) FILTER (column_name = 'humidite') AS humidite,
    max(filled) FILTER (column_name = 'ra') AS ra,
    max(filled) FILTER (column_name = 'eto') AS eto,
    max(filled) FILTER (column_name = 'vpd') AS vpd,
    max(filled) FILTER (column_name = 'soil_temp') AS soil_temp,
    max(filled) FILTER (column_name = 'soil_moisture') AS soil_moisture,
    least(greatest(categorie, 1), 3) AS categorie
FROM bracketed
GROUP BY row_id, site_id, obs_date, categorie
