WITH history AS (
    SELECT * EXCLUDE (row_id) FROM $weather QUALIFY $is_latest_of_day
), landed AS (
    SELECT p.*
    FROM $weather_response_parse AS p JOIN landed_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY p.site_id, obs_date ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT *, 'kept' AS row_origin FROM history ANTI JOIN landed USING (site_id, obs_date)
UNION ALL BY NAME
SELECT *, 'updated' AS row_origin FROM landed SEMI JOIN history USING (site_id, obs_date)
UNION ALL BY NAME
SELECT *, 'inserted' AS row_origin FROM landed ANTI JOIN history USING (site_id, obs_date)
