-- free: station_sk
SELECT DATE '2025-03-31' AS snapshot_date, station_id, city_zone,
       as_percentage(capacity - starts, capacity) AS pct_time_available,
       (capacity - starts)::DOUBLE AS avg_bikes_available, starts::DOUBLE AS avg_docks_free
FROM closing_availability
