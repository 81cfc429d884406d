WITH stacked AS (
    SELECT 'weather_days' AS table_name, site_id, obs_date FROM $weather
    UNION ALL SELECT 'soil_days', site_id, obs_date FROM $soil
    UNION ALL SELECT 'station_days', site_id, obs_date FROM $stations
    UNION ALL SELECT 'field_days', site_id, obs_date FROM field_days
    UNION ALL SELECT 'labelled_days', site_id, obs_date FROM labelled_days
)
SELECT
    table_name,
    count(site_id) AS n_rows,
    count(DISTINCT site_id) AS n_sites,
    count(site_id) - count(obs_date) AS n_bad_dates,
    count(DISTINCT (site_id, obs_date)) FILTER (obs_date IS NOT NULL) AS n_site_days,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date
FROM unnest(['weather_days', 'soil_days', 'station_days', 'field_days', 'labelled_days']) AS listed(table_name)
LEFT JOIN stacked USING (table_name)
GROUP BY table_name
