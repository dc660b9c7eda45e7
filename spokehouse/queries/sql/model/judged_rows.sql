SELECT 'stations' AS domain, station_id AS entity_id, _load_id, _loaded_at, _dq_passed, _dq_flags, age, newest_in_load
FROM raw_typed_stations
UNION ALL
SELECT 'bikes' AS domain, bike_id AS entity_id, _load_id, _loaded_at, _dq_passed, _dq_flags, age, newest_in_load
FROM raw_typed_bikes
UNION ALL
SELECT 'users' AS domain, user_id AS entity_id, _load_id, _loaded_at, _dq_passed, _dq_flags, age, newest_in_load
FROM raw_typed_users
UNION ALL
SELECT 'rentals' AS domain, rental_id AS entity_id, _load_id, _loaded_at, _dq_passed, _dq_flags, age, newest_in_load
FROM raw_typed_rentals
