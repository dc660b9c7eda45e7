SELECT count(*) AS total_bikes, sum(is_healthy)::BIGINT AS healthy_bikes,
       as_percentage(healthy_bikes, total_bikes) AS health_index,
       sum(is_low)::BIGINT AS ebikes_low_battery, sum(is_overdue)::BIGINT AS bikes_overdue_service
FROM bike_conditions
WHERE is_current
