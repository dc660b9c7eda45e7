SELECT rental_id, start_time, price, is_flagged, date_sk,
       user_from, bike_from, start_station_from, end_station_from, _curated_at
FROM tied_facts
