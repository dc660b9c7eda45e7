SELECT rental_id, start_time, city_zone, capacity, b.status AS bike_status, battery_level, region, kyc_status
FROM rental_facts f
ASOF LEFT JOIN station_versions s ON s.station_id = f.start_station_id AND start_time >= s.effective_from
ASOF LEFT JOIN bike_versions b ON b.bike_id = f.bike_id AND start_time >= b.effective_from
ASOF LEFT JOIN user_versions u ON u.user_id = f.user_id AND start_time >= u.effective_from
