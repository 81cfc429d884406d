WITH unlabelled AS (
    SELECT * RENAME (pump_status AS recorded_status, irrigation_volume AS recorded_volume), 0 AS pool FROM $labelled
), compared AS (
    SELECT *, irrigation_volume - recorded_volume AS miss
    FROM $labelling
    WHERE categorie IN (1, 2, 3) AND recorded_status IN (0, 1) AND need_score + recorded_volume IS NOT NULL
)
SELECT
    categorie,
    count(*) AS n_rows,
    count(*) FILTER (recorded_status = 0 AND pump_status = 0) AS tn,
    count(*) FILTER (recorded_status = 0 AND pump_status = 1) AS fp,
    count(*) FILTER (recorded_status = 1 AND pump_status = 0) AS fn,
    count(*) FILTER (recorded_status = 1 AND pump_status = 1) AS tp,
    (tp + tn) / n_rows AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_on,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_on,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    1 - avg(miss * miss) / nullif(var_pop(recorded_volume), 0) AS r2,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM compared
GROUP BY categorie
