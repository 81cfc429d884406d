-- The rows of the table "unlabelled" with labels. Extremes and median are taken within each "pool".
WITH scored AS (
    SELECT
        *,
        (soil_moisture - min(soil_moisture) OVER p)
            / nullif(max(soil_moisture) OVER p - min(soil_moisture) OVER p, 0) AS m,
        (eto - min(eto) OVER p) / nullif(max(eto) OVER p - min(eto) OVER p, 0) AS e,
        (tmean - min(tmean) OVER p) / nullif(max(tmean) OVER p - min(tmean) OVER p, 0) AS t,
        (vpd - min(vpd) OVER p) / nullif(max(vpd) OVER p - min(vpd) OVER p, 0) AS v,
        0.4e0 * (1 - m) + 0.3e0 * e + 0.15e0 * t + 0.15e0 * v AS need_score
    FROM unlabelled
    WINDOW p AS (PARTITION BY pool)
)
SELECT
    *,
    median(need_score) OVER (PARTITION BY pool) AS threshold,
    coalesce(need_score > threshold, false)::INTEGER AS pump_status,
    eto * $kc AS need,
    CASE WHEN pump_status = 0 OR need < 0 THEN 0 WHEN need > 15 THEN 15 ELSE need END AS irrigation_volume
FROM scored
