WITH tracked(domain, names) AS (
    VALUES ('stations', ['station_name', 'capacity', 'city_zone', 'status']),
           ('bikes', ['status', 'battery_level', 'odometer_km', 'firmware_version']),
           ('users', ['customer_name', 'region', 'kyc_status', 'city'])
),
pairs AS (
    SELECT 'stations' AS domain, n.station_id AS entity_id, [
        ifnull(n.station_name, '') <> ifnull(v.station_name, ''),
        n.capacity <> v.capacity,
        ifnull(n.city_zone, '') <> ifnull(v.city_zone, ''),
        ifnull(n.status, '') <> ifnull(v.status, '')
    ] AS differs
    FROM station_versions n JOIN station_versions v ON v.station_id = n.station_id AND v.effective_to = n.effective_from
    UNION ALL
    SELECT 'bikes' AS domain, n.bike_id AS entity_id, [
        ifnull(n.status, '') <> ifnull(v.status, ''),
        n.battery_level <> v.battery_level,
        n.odometer_km <> v.odometer_km,
        ifnull(n.firmware_version, '') <> ifnull(v.firmware_version, '')
    ] AS differs
    FROM bike_versions n JOIN bike_versions v ON v.bike_id = n.bike_id AND v.effective_to = n.effective_from
    UNION ALL
    SELECT 'users' AS domain, n.user_id AS entity_id, [
        ifnull(n.customer_name, '') <> ifnull(v.customer_name, ''),
        ifnull(n.region, '') <> ifnull(v.region, ''),
        ifnull(n.kyc_status, '') <> ifnull(v.kyc_status, ''),
        ifnull(n.city, '') <> ifnull(v.city, '')
    ] AS differs
    FROM user_versions n JOIN user_versions v ON v.user_id = n.user_id AND v.effective_to = n.effective_from
)
SELECT domain, column_name, count(*) FILTER (differs[place]) AS changes,
       count(*) FILTER (differs[place] AND list_sum(differs::INT[]) = 1) AS sole_changes,
       count(DISTINCT entity_id) FILTER (differs[place]) AS entities
FROM (SELECT domain, unnest(names) AS column_name, unnest([1, 2, 3, 4]) AS place FROM tracked)
LEFT JOIN pairs USING (domain)
GROUP BY ALL
