WITH unconverted AS $fields
FROM $conversion
