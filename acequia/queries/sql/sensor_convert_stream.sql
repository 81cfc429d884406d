SELECT DISTINCT
    tick_id,
    device_id,
    site_id,
    event_time,
    100 - moisture_adc::DOUBLE / 4095 * 100 AS soil_moisture,
    CASE WHEN isfinite(probe_temp) THEN nullif(probe_temp, -127) END AS soil_temp,
    coalesce(probe_temp = -127, false) AS probe_fault
FROM sensor_ticks
