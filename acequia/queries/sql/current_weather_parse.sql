WITH polls AS (
    SELECT DISTINCT poll_id, device_id, event_time, body,
        CASE
            WHEN NOT wifi_ok THEN 'wifi_down'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'OBJECT' THEN 'json_error'
            ELSE 'ok'
        END AS outcome
    FROM weather_polls
), answers AS (
    SELECT *, CASE WHEN outcome = 'ok' THEN body END AS answer FROM polls
)
SELECT
    poll_id,
    device_id,
    event_time,
    outcome,
    CASE WHEN json_type(answer, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (answer ->> '$.main.temp')::DOUBLE
    END AS air_temp,
    CASE WHEN json_type(answer, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(trunc((answer ->> '$.main.humidity')::DOUBLE) AS INTEGER)
    END AS air_humidity,
    CASE WHEN json_type(answer, '$.weather[0].description') = 'VARCHAR'
        THEN answer ->> '$.weather[0].description'
    END AS description
FROM answers
