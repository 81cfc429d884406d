-- Each distinct sensor tick, converted, with the category that its device had at the time.
SELECT t.*, tick_id AS case_id, coalesce(setting_value, 0) AS categorie
FROM $sensor_convert_stream AS t
ASOF LEFT JOIN (FROM $settings_in_force WHERE setting = 'categorie') USING (device_id, event_time)
