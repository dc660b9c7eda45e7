SELECT bike_id, bike_type, status, purchase_date, last_service_date, odometer_km, battery_level, firmware_version,
       _dq_passed, _dq_flags, _source_file
FROM raw_typed_bikes
WHERE age = 1
