SELECT 'ANALYST' AS role, rental_id, user_id, start_station_id, start_time, start_lat, start_lon, end_lat, end_lon
FROM raw_typed_rentals WHERE age = 1
UNION ALL
SELECT 'OTHER', rental_id, user_id, start_station_id, start_time, NULL, NULL, NULL, NULL
FROM raw_typed_rentals WHERE age = 1
