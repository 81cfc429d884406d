WITH records AS (
    SELECT
        *,
        eto * $kc AS unlimited,
        CASE WHEN unlimited < 0 THEN 0 WHEN unlimited > 15 THEN 15 ELSE unlimited END AS need
    FROM $labelled
    WHERE pump_status IN (0, 1) AND irrigation_volume IS NOT NULL
), by_day AS (
    SELECT site_id, obs_date, avg(pump_status * irrigation_volume) AS given, avg(need) AS needed
    FROM records
    GROUP BY site_id, obs_date
)
SELECT
    site_id,
    date_trunc('month', obs_date)::DATE AS month_start,
    count(*) AS n_days,
    sum(given) AS given_mm,
    sum(needed) AS need_mm,
    given_mm / nullif(need_mm, 0) AS share_of_need,
    CASE
        WHEN round(0.8e0 * need_mm - given_mm, 6) > 0 THEN 'short'
        WHEN round(given_mm - 1.2e0 * need_mm, 6) > 0 THEN 'excessive'
        ELSE 'adequate'
    END AS verdict
FROM by_day
WHERE needed IS NOT NULL
GROUP BY site_id, month_start
