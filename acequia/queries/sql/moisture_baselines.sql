-- All of moisture_regenerate that does not depend on the noise.
WITH unconverted AS $fields
SELECT row_id, site_id, obs_date, $seasonal_moisture AS baseline
FROM unconverted JOIN $moisture_checks USING (site_id)
WHERE near_constant
