SELECT DATE '2025-03-31' AS snapshot_date, total_rentals, flagged_rentals, anomaly_probability,
       total_registered, active_last_30d, as_percentage(active_last_30d, total_registered) AS engagement_ratio,
       total_bikes, healthy_bikes, health_index,
       (SELECT count(*) FROM closing_availability) AS stations,
       (SELECT ifnull(sum(starts), 0)::BIGINT FROM closing_availability) AS station_starts,
       (SELECT ifnull(as_money(total_revenue), 0) FROM channel_revenue) AS total_revenue
FROM closing_anomalies POSITIONAL JOIN closing_engagement POSITIONAL JOIN closing_fleet
