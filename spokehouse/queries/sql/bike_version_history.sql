SELECT bike_id, bike_type, status, battery_level, odometer_km, effective_from::DATE AS from_date,
       if(is_current, 'current', strftime(effective_to, '%Y-%m-%d')) AS to_date, is_current
FROM bike_versions SEMI JOIN (FROM bike_versions WHERE NOT is_current) USING (bike_id)
