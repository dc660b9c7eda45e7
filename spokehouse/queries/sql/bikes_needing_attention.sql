SELECT bike_id, bike_type, status, battery_level, odometer_km,
       [reason FOR reason IN [
           CASE WHEN status = 'maintenance' THEN 'IN_MAINTENANCE' WHEN status IS NULL THEN 'UNKNOWN_STATUS' END,
           CASE WHEN is_low = 1 THEN 'LOW_BATTERY' END,
           CASE WHEN is_overdue = 1 THEN 'OVERDUE_SERVICE' END
       ] IF reason IS NOT NULL] AS reasons
FROM bike_conditions
WHERE is_current AND is_healthy = 0
