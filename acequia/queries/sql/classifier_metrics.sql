SELECT
    model_id,
    count(*) FILTER (pump_status = 0 AND predicted_status = 0) AS tn,
    count(*) FILTER (pump_status = 0 AND predicted_status = 1) AS fp,
    count(*) FILTER (pump_status = 1 AND predicted_status = 0) AS fn,
    count(*) FILTER (pump_status = 1 AND predicted_status = 1) AS tp,
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_on,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_on,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM model_bundles LEFT JOIN $scored_by_all USING (model_id)
GROUP BY model_id
