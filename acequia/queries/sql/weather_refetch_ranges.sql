WITH history AS (
    FROM $weather WHERE obs_date IS NOT NULL
), calendar AS (
    SELECT site_id,
        unnest(generate_series(min(obs_date), (SELECT max(obs_date) FROM history), INTERVAL 1 DAY))::DATE AS obs_date
    FROM history
    GROUP BY site_id
), lacking AS (
    FROM calendar
    EXCEPT SELECT site_id, obs_date FROM history
    WHERE tmean + tmin + tmax + humidite + soil_temp + soil_moisture IS NOT NULL
), runs AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY site_id ORDER BY obs_date))::INTEGER AS run FROM lacking
)
SELECT
    site_id,
    strftime(min(obs_date), '%Y%m%d') AS start_key,
    strftime(max(obs_date), '%Y%m%d') AS end_key,
    count(*)::INTEGER AS n_days,
    latitude,
    longitude
FROM runs LEFT JOIN sites USING (site_id)
GROUP BY site_id, run, latitude, longitude
