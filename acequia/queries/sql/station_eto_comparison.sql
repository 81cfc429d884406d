WITH readings AS (
    SELECT *, $eto_formula AS estimate FROM $station_collect QUALIFY $is_latest_of_day
)
SELECT
    station_id,
    count(*) AS n_rows,
    avg(eto) AS mean_reported,
    avg(estimate) AS mean_estimate,
    sqrt(avg(pow(eto - estimate, 2))) AS rmse,
    sum(eto * estimate) / nullif(sum(estimate * estimate), 0) AS factor
FROM readings
WHERE eto + estimate IS NOT NULL
GROUP BY station_id
