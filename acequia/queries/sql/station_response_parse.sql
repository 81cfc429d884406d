WITH files AS (
    SELECT file_id, site_id,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.Data.Providers[0].Records[*]') END AS records
    FROM landed_files
    WHERE kind = 'station' AND http_status = 200
), records AS (
    SELECT file_id, site_id, generate_subscripts(records, 1) - 1 AS record_index, unnest(records) AS item FROM files
), texts AS (
    SELECT
        *,
        item ->> '$.Date' AS obs_date,
        item ->> '$.Station' AS station,
        TRY_CAST(item ->> '$.DayAirTmpAvg.Value' AS DOUBLE) AS tmean,
        TRY_CAST(item ->> '$.DayAirTmpMin.Value' AS DOUBLE) AS tmin,
        TRY_CAST(item ->> '$.DayAirTmpMax.Value' AS DOUBLE) AS tmax,
        TRY_CAST(item ->> '$.DayRelHumAvg.Value' AS DOUBLE) AS humidite,
        TRY_CAST(item ->> '$.DayEto.Value' AS DOUBLE) AS eto,
        TRY_CAST(item ->> '$.DaySolRadAvg.Value' AS DOUBLE) AS solar_radiation,
        TRY_CAST(item ->> '$.DayWindSpdAvg.Value' AS DOUBLE) AS wind_speed
    FROM records
)
SELECT
    file_id,
    record_index::INTEGER AS record_index,
    site_id,
    $real_date AS obs_date,
    CASE WHEN regexp_full_match(trim(station), '[+-]?\d+') THEN TRY_CAST(station AS BIGINT) END AS station_id,
    CASE WHEN isfinite(tmean) THEN tmean END AS tmean,
    CASE WHEN isfinite(tmin) THEN tmin END AS tmin,
    CASE WHEN isfinite(tmax) THEN tmax END AS tmax,
    CASE WHEN isfinite(humidite) THEN humidite END AS humidite,
    CASE WHEN isfinite(eto) THEN eto END AS eto,
    CASE WHEN isfinite(solar_radiation) THEN solar_radiation END AS solar_radiation,
    CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed
FROM texts
