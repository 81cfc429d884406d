WITH judged AS (
    SELECT *,
        CASE
            WHEN pump_status = 0 AND irrigation_volume > 0 THEN 'zeroed'
            WHEN pump_status = 1 AND irrigation_volume = 0 THEN 'raised'
            ELSE 'none'
        END AS correction
    FROM $labelled
)
SELECT
    row_id,
    pump_status,
    CASE
        WHEN correction = 'zeroed' THEN 0
        WHEN correction = 'none' THEN irrigation_volume
        WHEN eto IS NOT NULL THEN least(greatest(0.8e0 * eto, 2), 8)
    END AS irrigation_volume,
    correction
FROM judged
