SELECT *,
       (bike_type = 'ebike' AND battery_level < 25)::INT AS is_low,
       (odometer_km >= 50000)::INT AS is_overdue,
       ((is_low + is_overdue = 0 AND status <> 'maintenance') IS TRUE)::INT AS is_healthy
FROM bike_versions
