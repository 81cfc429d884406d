WITH unconverted AS $fields
FROM $finalising
