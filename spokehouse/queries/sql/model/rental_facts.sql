SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
       distance_km, price, plan_type, channel, device_info, start_lat, start_lon, end_lat, end_lon, is_flagged,
       start_time::DATE AS ride_date, strftime(start_time, '%Y%m%d')::INT AS date_sk, _loaded_at AS _curated_at
FROM raw_typed_rentals
WHERE newest_in_load AND _dq_passed
QUALIFY _loaded_at = min(_loaded_at) OVER (PARTITION BY rental_id)
