SELECT 'stations' AS domain, station_id AS entity_id, effective_from, effective_to FROM station_versions
UNION ALL
SELECT 'bikes' AS domain, bike_id AS entity_id, effective_from, effective_to FROM bike_versions
UNION ALL
SELECT 'users' AS domain, user_id AS entity_id, effective_from, effective_to FROM user_versions
