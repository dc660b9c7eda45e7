WITH new_stations AS (FROM landed_typed_stations WHERE age = 1 AND _dq_passed),
new_bikes AS (FROM landed_typed_bikes WHERE age = 1 AND _dq_passed),
new_users AS (FROM landed_typed_users WHERE age = 1 AND _dq_passed),
new_rentals AS (FROM landed_typed_rentals WHERE age = 1 AND _dq_passed),
anomalies AS (
    SELECT count(*) AS total_rentals, sum((is_flagged IS TRUE)::INT)::BIGINT AS flagged_rentals FROM new_rentals
),
engagement AS (
    SELECT count(*) AS total_registered,
           count(*) FILTER (user_id IN (SELECT user_id FROM new_rentals WHERE start_time >= TIMESTAMP '2025-03-08'))
               AS active_last_30d
    FROM new_users
),
fleet AS (
    SELECT count(*) AS total_bikes,
           sum(((odometer_km < 50000 AND status <> 'maintenance'
                 AND NOT (bike_type = 'ebike' AND battery_level < 25)) IS TRUE)::INT)::BIGINT AS healthy_bikes
    FROM new_bikes
),
revenues AS (SELECT as_money(price) AS revenue FROM new_rentals GROUP BY channel, plan_type)
SELECT DATE '2025-04-07' AS snapshot_date,
       total_rentals, flagged_rentals, as_percentage(flagged_rentals, total_rentals) AS anomaly_probability,
       total_registered, active_last_30d, as_percentage(active_last_30d, total_registered) AS engagement_ratio,
       total_bikes, healthy_bikes, as_percentage(healthy_bikes, total_bikes) AS health_index,
       (SELECT count(*) FROM new_stations) AS stations,
       (SELECT count(*) FROM new_rentals JOIN new_stations ON start_station_id = station_id
        WHERE start_time::DATE = DATE '2025-04-07') AS station_starts,
       (SELECT ifnull(as_money(revenue), 0) FROM revenues) AS total_revenue
FROM anomalies POSITIONAL JOIN engagement POSITIONAL JOIN fleet
