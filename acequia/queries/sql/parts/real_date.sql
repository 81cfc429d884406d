-- The text obs_date as a date, if it is exactly a real yyyy-MM-dd date.
CASE WHEN regexp_full_match(obs_date, '\d{4}-\d{2}-\d{2}') AND obs_date >= '0001' THEN TRY_CAST(obs_date AS DATE) END
