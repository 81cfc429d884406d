WITH unconverted AS $fields
SELECT * EXCLUDE (mean_eto) FROM $moisture_checks
