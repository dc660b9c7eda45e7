SELECT 'stations' AS domain, 'latitude' AS column_name, count(*) - count(delivered.latitude) AS missing,
       count(delivered.latitude) - count(latitude) AS unreadable, count(latitude) AS readable,
       count(DISTINCT latitude) AS distinct_values
FROM raw_typed_stations
UNION ALL
SELECT 'stations' AS domain, 'longitude' AS column_name, count(*) - count(delivered.longitude) AS missing,
       count(delivered.longitude) - count(longitude) AS unreadable, count(longitude) AS readable,
       count(DISTINCT longitude) AS distinct_values
FROM raw_typed_stations
UNION ALL
SELECT 'stations' AS domain, 'capacity' AS column_name, count(*) - count(delivered.capacity) AS missing,
       count(delivered.capacity) - count(capacity) AS unreadable, count(capacity) AS readable,
       count(DISTINCT capacity) AS distinct_values
FROM raw_typed_stations
UNION ALL
SELECT 'stations' AS domain, 'install_date' AS column_name, count(*) - count(delivered.install_date) AS missing,
       count(delivered.install_date) - count(install_date) AS unreadable, count(install_date) AS readable,
       count(DISTINCT install_date) AS distinct_values
FROM raw_typed_stations
UNION ALL
SELECT 'bikes' AS domain, 'purchase_date' AS column_name, count(*) - count(delivered.purchase_date) AS missing,
       count(delivered.purchase_date) - count(purchase_date) AS unreadable, count(purchase_date) AS readable,
       count(DISTINCT purchase_date) AS distinct_values
FROM raw_typed_bikes
UNION ALL
SELECT 'bikes' AS domain, 'last_service_date' AS column_name, count(*) - count(delivered.last_service_date) AS missing,
       count(delivered.last_service_date) - count(last_service_date) AS unreadable,
       count(last_service_date) AS readable, count(DISTINCT last_service_date) AS distinct_values
FROM raw_typed_bikes
UNION ALL
SELECT 'bikes' AS domain, 'odometer_km' AS column_name, count(*) - count(delivered.odometer_km) AS missing,
       count(delivered.odometer_km) - count(odometer_km) AS unreadable, count(odometer_km) AS readable,
       count(DISTINCT odometer_km) AS distinct_values
FROM raw_typed_bikes
UNION ALL
SELECT 'bikes' AS domain, 'battery_level' AS column_name, count(*) - count(delivered.battery_level) AS missing,
       count(delivered.battery_level) - count(battery_level) AS unreadable, count(battery_level) AS readable,
       count(DISTINCT battery_level) AS distinct_values
FROM raw_typed_bikes
UNION ALL
SELECT 'users' AS domain, 'dob' AS column_name, count(*) - count(delivered.dob) AS missing,
       count(delivered.dob) - count(dob) AS unreadable, count(dob) AS readable,
       count(DISTINCT dob) AS distinct_values
FROM raw_typed_users
UNION ALL
SELECT 'users' AS domain, 'registration_date' AS column_name, count(*) - count(delivered.registration_date) AS missing,
       count(delivered.registration_date) - count(registration_date) AS unreadable,
       count(registration_date) AS readable, count(DISTINCT registration_date) AS distinct_values
FROM raw_typed_users
UNION ALL
SELECT 'users' AS domain, 'is_student' AS column_name, count(*) - count(delivered.is_student) AS missing,
       count(delivered.is_student) - count(is_student) AS unreadable, count(is_student) AS readable,
       count(DISTINCT is_student) AS distinct_values
FROM raw_typed_users
UNION ALL
SELECT 'rentals' AS domain, 'start_time' AS column_name, count(*) - count(delivered.start_time) AS missing,
       count(delivered.start_time) - count(start_time) AS unreadable, count(start_time) AS readable,
       count(DISTINCT start_time) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'end_time' AS column_name, count(*) - count(delivered.end_time) AS missing,
       count(delivered.end_time) - count(end_time) AS unreadable, count(end_time) AS readable,
       count(DISTINCT end_time) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'duration_sec' AS column_name, count(*) - count(delivered.duration_sec) AS missing,
       count(delivered.duration_sec) - count(duration_sec) AS unreadable, count(duration_sec) AS readable,
       count(DISTINCT duration_sec) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'distance_km' AS column_name, count(*) - count(delivered.distance_km) AS missing,
       count(delivered.distance_km) - count(distance_km) AS unreadable, count(distance_km) AS readable,
       count(DISTINCT distance_km) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'price' AS column_name, count(*) - count(delivered.price) AS missing,
       count(delivered.price) - count(price) AS unreadable, count(price) AS readable,
       count(DISTINCT price) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'start_lat' AS column_name, count(*) - count(delivered.start_gps) AS missing,
       count(delivered.start_gps) - count(start_lat) AS unreadable, count(start_lat) AS readable,
       count(DISTINCT start_lat) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'start_lon' AS column_name, count(*) - count(delivered.start_gps) AS missing,
       count(delivered.start_gps) - count(start_lon) AS unreadable, count(start_lon) AS readable,
       count(DISTINCT start_lon) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'end_lat' AS column_name, count(*) - count(delivered.end_gps) AS missing,
       count(delivered.end_gps) - count(end_lat) AS unreadable, count(end_lat) AS readable,
       count(DISTINCT end_lat) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'end_lon' AS column_name, count(*) - count(delivered.end_gps) AS missing,
       count(delivered.end_gps) - count(end_lon) AS unreadable, count(end_lon) AS readable,
       count(DISTINCT end_lon) AS distinct_values
FROM raw_typed_rentals
UNION ALL
SELECT 'rentals' AS domain, 'is_flagged' AS column_name, count(*) - count(delivered.is_flagged) AS missing,
       count(delivered.is_flagged) - count(is_flagged) AS unreadable, count(is_flagged) AS readable,
       count(DISTINCT is_flagged) AS distinct_values
FROM raw_typed_rentals
