WITH scored AS MATERIALIZED $scored_by_all
SELECT
    sites.site_id,
    sites.model_id AS deployed_model_id,
    count(*) AS n_rows,
    count(*) FILTER (deployed.predicted_status = 0 AND newest.predicted_status = 1) AS n_turned_on,
    count(*) FILTER (deployed.predicted_status = 1 AND newest.predicted_status = 0) AS n_turned_off,
    sum(deployed.predicted_volume) AS deployed_total_mm,
    sum(newest.predicted_volume) AS newest_total_mm
FROM sites
JOIN scored AS deployed ON deployed.site_id = sites.site_id AND deployed.model_id = sites.model_id
JOIN scored AS newest ON newest.row_id = deployed.row_id
WHERE newest.model_id = (SELECT max(model_id) FROM model_bundles) AND deployed.model_id <> newest.model_id
GROUP BY ALL
