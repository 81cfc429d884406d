WITH needs AS (
    SELECT *, $kc AS kc, CASE WHEN eto * kc IS NOT NULL THEN least(greatest(eto * kc, 0), 15) END AS need
    FROM $fields
    QUALIFY $is_latest_of_day
)
SELECT
    site_id,
    date_trunc('month', obs_date)::DATE AS month_start,
    categorie,
    kc,
    count(*) AS n_days,
    count(need) AS n_known,
    sum(need) AS total_need_mm,
    max(need) AS peak_need_mm
FROM needs
GROUP BY ALL
