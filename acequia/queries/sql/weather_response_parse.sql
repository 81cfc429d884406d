WITH entries AS $weather_entries
SELECT
    file_id,
    site_id,
    obs_date,
    max(reading) FILTER (name = 'T2M') AS tmean,
    max(reading) FILTER (name = 'T2M_MIN') AS tmin,
    max(reading) FILTER (name = 'T2M_MAX') AS tmax,
    max(reading) FILTER (name = 'RH2M') AS humidite,
    max(reading) FILTER (name = 'TS') AS soil_temp,
    max(reading) FILTER (name = 'GWETROOT') AS soil_moisture
FROM entries
WHERE day_key IS NOT NULL
    AND file_id NOT IN (SELECT file_id FROM entries WHERE day_key IS NOT NULL AND obs_date IS NULL)
GROUP BY file_id, site_id, obs_date
