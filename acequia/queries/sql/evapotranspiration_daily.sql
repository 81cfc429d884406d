SELECT
    row_id,
    h.site_id,
    obs_date,
    ra,
    $eto_formula AS eto,
    0.6108e0 * exp(17.27e0 * tmean / (tmean + 237.3e0)) AS es,
    es * humidite / 100 AS ea,
    CASE WHEN ea IS NOT NULL THEN greatest(0, es - ea) END AS vpd
FROM $weather AS h
LEFT JOIN $radiation AS r ON r.site_id = h.site_id AND r.day_of_year = dayofyear(h.obs_date)
WHERE obs_date IS NOT NULL
