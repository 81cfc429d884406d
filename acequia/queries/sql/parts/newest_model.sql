-- The bundle with the greatest id.
FROM model_bundles ORDER BY model_id DESC LIMIT 1
