SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
       distance_km, price, plan_type, channel, device_info, start_lat, start_lon, end_lat, end_lon, is_flagged,
       _dq_passed, _dq_flags, _source_file,
       (bike_id IN (SELECT bike_id FROM raw_bikes)
        AND start_station_id IN (SELECT station_id FROM raw_stations)
        AND user_id IN (SELECT user_id FROM raw_users)) IS TRUE AS _ref_checks_passed,
       _loaded_at
FROM raw_typed_rentals
WHERE age = 1
