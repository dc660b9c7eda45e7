SELECT station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone, install_date, status,
       _dq_passed, _dq_flags, _source_file
FROM raw_typed_stations
WHERE age = 1
