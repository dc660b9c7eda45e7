SELECT bike_id, battery_level, status, odometer_km FROM bike_versions WHERE is_current AND bike_type = 'ebike'
