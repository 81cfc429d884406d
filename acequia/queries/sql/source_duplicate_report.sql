WITH variants AS (
    SELECT 'weather' AS source, * EXCLUDE (row_id), count(*) AS n FROM $weather GROUP BY ALL
    UNION ALL BY NAME SELECT 'soil' AS source, * EXCLUDE (row_id), count(*) AS n FROM $soil GROUP BY ALL
    UNION ALL BY NAME SELECT 'station' AS source, * EXCLUDE (row_id), count(*) AS n FROM $stations GROUP BY ALL
)
SELECT
    site_id,
    obs_date,
    coalesce(sum(n) FILTER (source = 'weather'), 0)::BIGINT AS n_weather,
    coalesce(sum(n) FILTER (source = 'soil'), 0)::BIGINT AS n_soil,
    coalesce(sum(n) FILTER (source = 'station'), 0)::BIGINT AS n_station,
    greatest(n_weather, 1) * greatest(n_soil, 1) * greatest(n_station, 1) AS n_merged,
    count(*) > count(DISTINCT source) AS conflicting
FROM variants
WHERE obs_date IS NOT NULL
GROUP BY site_id, obs_date
HAVING n_merged > 1
