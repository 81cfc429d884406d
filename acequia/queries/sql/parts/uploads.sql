-- Uploaded datasets cut into lines, with their header and whether it has all required columns.
SELECT
    file_id,
    site_id,
    regexp_split_to_array(body, '\r?\n') AS lines,
    string_split(lines[1], ',') AS heads,
    list_has_all(heads, ['ETo', 'VPD', 'soil_moisture', 'soil_temp', 'categorie', 'pump_status', 'irrigation_volume'])
        AS complete
FROM landed_files
WHERE kind = 'dataset'
