SELECT
    categorie,
    count(*) FILTER (pump_status = 0) AS n_off,
    count(*) FILTER (pump_status = 1) AS n_on,
    100 * n_on / nullif(n_off + n_on, 0) AS on_pct,
    avg(irrigation_volume) FILTER (pump_status = 0) AS mean_volume_off,
    avg(irrigation_volume) FILTER (pump_status = 1) AS mean_volume_on,
    n_off = 0 OR n_on = 0 AS unbalanced
FROM unnest([1, 2, 3]) AS categories(categorie) LEFT JOIN $labelled USING (categorie)
GROUP BY categorie
