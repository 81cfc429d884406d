WITH stacked AS (
    SELECT 'weather' AS source, site_id, obs_date FROM $weather
    UNION ALL SELECT 'soil', site_id, obs_date FROM $soil
    UNION ALL SELECT 'station', site_id, obs_date FROM $stations
), calendar AS (
    SELECT site_id, min(obs_date) AS first_date, unnest(range(max(obs_date) - min(obs_date) + 1))::INTEGER AS day_index
    FROM stacked
    GROUP BY site_id
)
SELECT
    c.site_id,
    first_date + day_index AS obs_date,
    day_index,
    count(*) FILTER (source = 'weather') > 0 AS has_weather,
    count(*) FILTER (source = 'soil') > 0 AS has_soil,
    count(*) FILTER (source = 'station') > 0 AS has_station
FROM calendar AS c
LEFT JOIN stacked AS s ON s.site_id = c.site_id AND s.obs_date = first_date + day_index
GROUP BY c.site_id, first_date, day_index
