SELECT 'landed' AS _load_id, arrived_at AS _loaded_at, file_path AS _source_file,
       fields[1] AS rental_id, fields[2] AS user_id, fields[3] AS bike_id, fields[4] AS start_station_id,
       fields[5] AS end_station_id, fields[6] AS start_time, fields[7] AS end_time, fields[8] AS duration_sec,
       fields[9] AS distance_km, fields[10] AS price, fields[11] AS plan_type, fields[12] AS channel,
       fields[13] AS device_info, fields[14] AS start_gps, fields[15] AS end_gps, fields[16] AS is_flagged
FROM parsed_lines
WHERE domain = 'rentals' AND NOT is_broken
