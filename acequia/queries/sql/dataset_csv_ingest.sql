WITH numbered AS (
    SELECT file_id, site_id, heads, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
    FROM $uploads
    WHERE complete
), typed AS (
    SELECT
        *,
        string_split(line, ',') AS cells,
        trim(cells[list_position(heads, 'date')], ' ') AS obs_date,
        TRY_CAST(cells[list_position(heads, 'ETo')] AS DOUBLE) AS eto,
        TRY_CAST(cells[list_position(heads, 'VPD')] AS DOUBLE) AS vpd,
        TRY_CAST(cells[list_position(heads, 'soil_moisture')] AS DOUBLE) AS soil_moisture,
        TRY_CAST(cells[list_position(heads, 'soil_temp')] AS DOUBLE) AS soil_temp,
        TRY_CAST(cells[list_position(heads, 'categorie')] AS DOUBLE) AS categorie,
        TRY_CAST(cells[list_position(heads, 'pump_status')] AS DOUBLE) AS pump_status,
        TRY_CAST(cells[list_position(heads, 'irrigation_volume')] AS DOUBLE) AS irrigation_volume
    FROM numbered
)
SELECT
    file_id,
    line_number::INTEGER AS line_number,
    site_id,
    $real_date AS obs_date,
    CASE WHEN isfinite(eto) THEN eto END AS eto,
    CASE WHEN isfinite(vpd) THEN vpd END AS vpd,
    CASE WHEN isfinite(soil_moisture) THEN soil_moisture END AS soil_moisture,
    CASE WHEN isfinite(soil_temp) THEN soil_temp END AS soil_temp,
    TRY_CAST(trunc(categorie) AS INTEGER) AS categorie,
    TRY_CAST(trunc(pump_status) AS INTEGER) AS pump_status,
    CASE WHEN isfinite(irrigation_volume) THEN irrigation_volume END AS irrigation_volume
FROM typed
WHERE line_number > 1 AND line <> '' AND len(cells) <= len(heads)
