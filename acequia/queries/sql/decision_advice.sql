WITH decided AS (FROM $batch_score JOIN labelled_days USING (row_id) WHERE p_on IS NOT NULL)
SELECT row_id, category_name, predicted_status, predicted_volume, duration_minutes, advice FROM $explanations
