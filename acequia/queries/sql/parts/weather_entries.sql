-- For each weather file that has all six parameters, their entries; an empty one gives a null key.
WITH parameters AS (
    SELECT file_id, site_id, landed_at, name,
        CASE WHEN json_valid(body) THEN json_extract(body, '/properties/parameter/' || name) END AS series
    FROM landed_files, unnest(['T2M', 'T2M_MIN', 'T2M_MAX', 'RH2M', 'TS', 'GWETROOT']) AS wanted(name)
    WHERE kind = 'weather' AND http_status = 200
    QUALIFY count(*) FILTER (json_type(series) = 'OBJECT') OVER (PARTITION BY file_id) = 6
), entries AS (
    SELECT *, unnest(list_resize(json_keys(series), greatest(1, len(json_keys(series))))) AS day_key FROM parameters
)
SELECT file_id, site_id, landed_at, name, day_key,
    CASE WHEN regexp_full_match(day_key, '\d{8}') AND day_key >= '0001'
        THEN TRY_CAST(day_key[1:4] || '-' || day_key[5:6] || '-' || day_key[7:8] AS DATE)
    END AS obs_date,
    CASE WHEN json_type(series, '/' || day_key) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif(json_extract(series, '/' || day_key)::DOUBLE, -999)
    END AS reading
FROM entries
