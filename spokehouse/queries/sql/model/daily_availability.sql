WITH days AS (
    SELECT _loaded_at::DATE AS snapshot_date FROM raw_stations UNION SELECT _loaded_at::DATE FROM raw_rentals
),
last_versions AS (
    SELECT * FROM days JOIN station_versions ON effective_from::DATE <= snapshot_date
    QUALIFY effective_from = max(effective_from) OVER (PARTITION BY snapshot_date, station_id)
),
counted AS (
    SELECT snapshot_date, station_id, city_zone, capacity, count(rental_id) AS starts
    FROM last_versions
    LEFT JOIN rental_facts ON start_station_id = station_id AND ride_date = snapshot_date
        AND _curated_at >= effective_from AND _curated_at::DATE <= snapshot_date
    GROUP BY ALL
)
SELECT snapshot_date, station_id, city_zone, as_percentage(capacity - starts, capacity) AS pct_time_available,
       (capacity - starts)::DOUBLE AS avg_bikes_available, starts::DOUBLE AS avg_docks_free
FROM counted
