WITH weather AS (
    SELECT file_id, bool_or(day_key IS NOT NULL AND obs_date IS NULL) AS misdated FROM $weather_entries GROUP BY file_id
), yields AS (
    SELECT file_id, count(*) AS n_rows
    FROM (
        SELECT file_id FROM $weather_response_parse
        UNION ALL SELECT file_id FROM $station_response_parse
        UNION ALL SELECT file_id FROM $dataset_csv_ingest
    )
    GROUP BY file_id
), files AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS answer FROM landed_files
)
SELECT
    file_id,
    files.site_id,
    kind,
    CASE
        WHEN kind NOT IN ('weather', 'station', 'dataset') THEN 'unknown_kind'
        WHEN kind <> 'dataset' AND http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN kind <> 'dataset' AND json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN kind = 'weather' AND misdated IS NULL THEN 'missing_fields'
        WHEN kind = 'station' AND json_type(answer, '$.Data.Providers[0].Records') IS DISTINCT FROM 'ARRAY'
            THEN 'missing_fields'
        WHEN NOT complete THEN 'missing_fields'
        WHEN misdated THEN 'bad_date'
        ELSE 'ok'
    END AS verdict,
    coalesce(n_rows, 0) AS n_rows
FROM files
LEFT JOIN weather USING (file_id)
LEFT JOIN $uploads AS uploads USING (file_id)
LEFT JOIN yields USING (file_id)
