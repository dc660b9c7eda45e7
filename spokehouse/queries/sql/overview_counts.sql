SELECT count(DISTINCT entity_id) FILTER (domain = 'rentals') AS total_rentals,
       count(DISTINCT entity_id) FILTER (domain = 'stations') AS active_stations,
       count(DISTINCT entity_id) FILTER (domain = 'bikes') AS active_bikes,
       count(DISTINCT entity_id) FILTER (domain = 'users') AS registered_users
FROM judged_rows
WHERE newest_in_load AND _dq_passed
