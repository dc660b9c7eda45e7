SELECT 'landed' AS _load_id, arrived_at AS _loaded_at, file_path AS _source_file,
       fields[1] AS bike_id, fields[2] AS bike_type, fields[3] AS status, fields[4] AS purchase_date,
       fields[5] AS last_service_date, fields[6] AS odometer_km, fields[7] AS battery_level,
       fields[8] AS firmware_version
FROM parsed_lines
WHERE domain = 'bikes' AND NOT is_broken
