SELECT f.*,
       (SELECT max(effective_from) FROM user_versions v
        WHERE v.user_id = f.user_id AND effective_from <= _curated_at) AS user_from,
       (SELECT max(effective_from) FROM bike_versions v
        WHERE v.bike_id = f.bike_id AND effective_from <= _curated_at) AS bike_from,
       (SELECT max(effective_from) FROM station_versions v
        WHERE v.station_id = f.start_station_id AND effective_from <= _curated_at) AS start_station_from,
       (SELECT max(effective_from) FROM station_versions v
        WHERE v.station_id = f.end_station_id AND effective_from <= _curated_at) AS end_station_from
FROM rental_facts f
