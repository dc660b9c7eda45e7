SELECT role, rental_id, f.user_id, start_station_id, start_time, price,
       NULL::DOUBLE AS start_lat, NULL::DOUBLE AS start_lon, NULL::DOUBLE AS end_lat, NULL::DOUBLE AS end_lon
FROM rental_facts f
ASOF JOIN user_versions v ON v.user_id = f.user_id AND _curated_at >= effective_from
JOIN regional_roles ON upper(region) = sees
