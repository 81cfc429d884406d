-- The distinct app events that set something.
SELECT DISTINCT
    event_id,
    device_id,
    CASE pin WHEN 'V3' THEN 'categorie' WHEN 'V4' THEN 'surface' ELSE 'manual' END AS setting,
    CASE pin
        WHEN 'V3' THEN CASE WHEN int_value BETWEEN 0 AND 8 THEN int_value // 3 + 1 ELSE 0 END
        WHEN 'V4' THEN int_value
        ELSE (int_value = 1)::INTEGER
    END AS setting_value,
    event_time
FROM control_events
WHERE pin IN ('V3', 'V4', 'V7') AND int_value IS NOT NULL
