-- The decision of each of "models", whose trees are "nodes", for each of "cases" that has all features.
SELECT
    case_id,
    model_id,
    status_base + sum(leaf_value) FILTER (task = 'status') AS log_odds,
    1 / (1 + exp(-log_odds)) AS p_on,
    (p_on >= 0.5)::INTEGER AS predicted_status,
    CASE WHEN p_on >= 0.5 THEN p_on ELSE 1 - p_on END AS confidence,
    volume_base + sum(leaf_value) FILTER (task = 'volume') AS volume_raw,
    CASE WHEN p_on >= 0.5 THEN least(greatest(volume_raw, 0), 15) ELSE 0 END AS predicted_volume
FROM $reached_leaves JOIN models USING (model_id)
GROUP BY case_id, model_id, status_base, volume_base
