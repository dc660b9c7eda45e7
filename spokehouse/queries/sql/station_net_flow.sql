WITH counted AS (
    SELECT station_id, city_zone, capacity,
           (SELECT count(*) FROM rental_facts WHERE start_station_id = station_id AND ride_date = DATE '2025-03-31')
               AS departures,
           (SELECT count(*) FROM rental_facts WHERE end_station_id = station_id AND end_time::DATE = DATE '2025-03-31')
               AS arrivals
    FROM station_versions
    WHERE is_current
)
SELECT *, arrivals - departures AS surplus, as_percentage(surplus, capacity) AS pct_of_capacity FROM counted
