WITH records AS $labelled, cells AS (
    UNPIVOT (SELECT * REPLACE (categorie::DOUBLE AS categorie) FROM records)
    ON tmean, tmin, tmax, humidite, ra, eto, vpd, soil_temp, soil_moisture, categorie, irrigation_volume
    INTO NAME column_name VALUE x
), coherence(check_name, severity, n_violations) AS (
    SELECT 'both_statuses', 'error', 2 - count(DISTINCT pump_status) FROM records WHERE pump_status IN (0, 1)
    UNION ALL SELECT 'off_means_zero', 'error', count(*) FROM records WHERE pump_status = 0 AND irrigation_volume > 0
    UNION ALL
    SELECT 'on_means_positive', 'warning', count(*) FROM records WHERE pump_status = 1 AND irrigation_volume = 0
), checks AS (
    SELECT
        column_name AS check_name,
        'error' AS severity,
        min(x) AS min_value,
        max(x) AS max_value,
        count(*) FILTER (x < low OR x > high) AS n_violations,
        n_violations = 0 AND count(x) > 0 AS ok
    FROM $valid_ranges LEFT JOIN cells USING (column_name)
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT *, n_violations = 0 AS ok FROM coherence
)
SELECT *, bool_and(ok OR severity = 'warning') OVER () AS dataset_ok FROM checks
