SELECT
    device_id,
    to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
    count(*) AS n_ticks,
    count(*) FILTER (probe_fault) AS n_faults,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 600000000) AS n_late,
    min(soil_moisture) AS min_moisture,
    avg(soil_moisture) AS mean_moisture,
    max(soil_moisture) AS max_moisture,
    avg(soil_temp) AS mean_soil_temp
FROM $sensor_convert_stream JOIN (SELECT DISTINCT tick_id, received_at FROM sensor_ticks) USING (tick_id)
GROUP BY ALL
