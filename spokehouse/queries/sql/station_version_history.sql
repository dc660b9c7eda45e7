SELECT station_id, capacity, city_zone, effective_from::DATE AS from_date,
       if(is_current, 'current', strftime(effective_to, '%Y-%m-%d')) AS to_date, is_current
FROM station_versions
