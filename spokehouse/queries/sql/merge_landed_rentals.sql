SELECT rental_id, start_time, price, strftime(start_time, '%Y%m%d')::INT AS date_sk,
       (SELECT max(effective_from) FROM user_versions v WHERE v.user_id = n.user_id) AS user_from,
       (SELECT max(effective_from) FROM bike_versions v WHERE v.bike_id = n.bike_id) AS bike_from,
       (SELECT max(effective_from) FROM station_versions v WHERE v.station_id = n.start_station_id)
           AS start_station_from,
       (SELECT max(effective_from) FROM station_versions v WHERE v.station_id = n.end_station_id) AS end_station_from
FROM landed_typed_rentals n
WHERE age = 1 AND _dq_passed AND rental_id NOT IN (SELECT rental_id FROM rental_facts)
