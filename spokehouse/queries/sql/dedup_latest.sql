SELECT 'stations' AS domain, station_id AS entity_id, _load_id, _loaded_at, _source_file,
       [delivered.station_name, delivered.latitude, delivered.longitude, delivered.capacity, delivered.neighborhood,
        delivered.city_zone, delivered.install_date, delivered.status
       ] AS fields,
       count(*) OVER (PARTITION BY station_id) AS deliveries
FROM raw_typed_stations QUALIFY age = 1
UNION ALL
SELECT 'bikes' AS domain, bike_id AS entity_id, _load_id, _loaded_at, _source_file,
       [delivered.bike_type, delivered.status, delivered.purchase_date, delivered.last_service_date,
        delivered.odometer_km, delivered.battery_level, delivered.firmware_version
       ] AS fields,
       count(*) OVER (PARTITION BY bike_id) AS deliveries
FROM raw_typed_bikes QUALIFY age = 1
UNION ALL
SELECT 'users' AS domain, user_id AS entity_id, _load_id, _loaded_at, _source_file,
       [delivered.customer_name, delivered.dob, delivered.gender, delivered.email, delivered.phone,
        delivered.address, delivered.city, delivered.state, delivered.region, delivered.kyc_status,
        delivered.registration_date, delivered.is_student, delivered.corporate_id
       ] AS fields,
       count(*) OVER (PARTITION BY user_id) AS deliveries
FROM raw_typed_users QUALIFY age = 1
UNION ALL
SELECT 'rentals' AS domain, rental_id AS entity_id, _load_id, _loaded_at, _source_file,
       [delivered.user_id, delivered.bike_id, delivered.start_station_id, delivered.end_station_id,
        delivered.start_time, delivered.end_time, delivered.duration_sec, delivered.distance_km, delivered.price,
        delivered.plan_type, delivered.channel, delivered.device_info, delivered.start_gps, delivered.end_gps,
        delivered.is_flagged
       ] AS fields,
       count(*) OVER (PARTITION BY rental_id) AS deliveries
FROM raw_typed_rentals QUALIFY age = 1
