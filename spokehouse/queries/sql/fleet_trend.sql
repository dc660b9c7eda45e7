SELECT snapshot_date, count(bike_id) AS total_bikes, sum(is_healthy)::BIGINT AS healthy_bikes,
       as_percentage(healthy_bikes, total_bikes) AS health_index,
       sum(is_low)::BIGINT AS ebikes_low_battery, sum(is_overdue)::BIGINT AS bikes_overdue_service,
       ifnull(bikes_overdue_service > 0, false) AS service_warning,
       snapshot_date = max(snapshot_date) OVER () AS is_latest
FROM (SELECT DISTINCT _loaded_at::DATE AS snapshot_date FROM raw_bikes)
LEFT JOIN bike_conditions
    ON effective_from::DATE <= snapshot_date AND ifnull(effective_to::DATE, DATE 'infinity') > snapshot_date
GROUP BY snapshot_date
