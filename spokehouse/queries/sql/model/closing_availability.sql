SELECT station_id, city_zone, capacity,
       (SELECT count(*) FROM rental_facts
        WHERE start_station_id = station_id AND ride_date = DATE '2025-03-31' AND _curated_at >= effective_from)
           AS starts
FROM station_versions
WHERE is_current
