WITH w AS (
    UNPIVOT (FROM $weather QUALIFY $is_latest_of_day)
    ON tmean, tmin, tmax, humidite, soil_temp INTO NAME column_name VALUE reading
), s AS (
    UNPIVOT (FROM $stations QUALIFY $is_latest_of_day)
    ON tmean, tmin, tmax, humidite, soil_temp INTO NAME column_name VALUE reading
)
SELECT
    site_id,
    column_name,
    count(*) AS n_days,
    avg(w.reading) AS weather_mean,
    avg(s.reading) AS station_mean,
    avg(abs(w.reading - s.reading)) AS mae,
    sqrt(avg(pow(w.reading - s.reading, 2))) AS rmse
FROM w JOIN s USING (site_id, obs_date, column_name)
GROUP BY site_id, column_name
