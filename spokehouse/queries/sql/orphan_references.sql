SELECT 'user_id' AS reference, r.user_id AS missing_id, count(*) AS rentals,
       max(start_time) AS last_start
FROM raw_typed_rentals r ANTI JOIN raw_users known ON known.user_id = r.user_id
WHERE age = 1 AND r.user_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'bike_id' AS reference, r.bike_id AS missing_id, count(*) AS rentals,
       max(start_time) AS last_start
FROM raw_typed_rentals r ANTI JOIN raw_bikes known ON known.bike_id = r.bike_id
WHERE age = 1 AND r.bike_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'start_station_id' AS reference, r.start_station_id AS missing_id, count(*) AS rentals,
       max(start_time) AS last_start
FROM raw_typed_rentals r ANTI JOIN raw_stations known ON known.station_id = r.start_station_id
WHERE age = 1 AND r.start_station_id IS NOT NULL GROUP BY ALL
