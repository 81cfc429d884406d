WITH depths AS (
    SELECT site_id, obs_date, avg(pump_status * irrigation_volume) AS depth_mm
    FROM $labelled
    WHERE pump_status IN (0, 1) AND irrigation_volume IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT year(obs_date)::INTEGER AS obs_year, site_id, count(*) AS n_days, sum(depth_mm) AS total_mm
    FROM depths
    GROUP BY ALL
)
SELECT
    obs_year,
    (row_number() OVER (PARTITION BY obs_year ORDER BY round(total_mm, 6) DESC, site_id))::INTEGER AS site_rank,
    site_id,
    n_days,
    total_mm
FROM totals
QUALIFY site_rank <= 10
