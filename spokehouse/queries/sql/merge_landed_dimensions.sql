WITH changed AS (
    SELECT 'stations' AS domain, n.station_id AS entity_id, v.effective_from
    FROM landed_typed_stations n LEFT JOIN station_versions v ON v.station_id = n.station_id AND is_current
    WHERE age = 1 AND _dq_passed AND (
        effective_from IS NULL
        OR ifnull(n.station_name, '') <> ifnull(v.station_name, '')
        OR n.capacity <> v.capacity
        OR ifnull(n.city_zone, '') <> ifnull(v.city_zone, '')
        OR ifnull(n.status, '') <> ifnull(v.status, '')
    )
    UNION ALL
    SELECT 'bikes' AS domain, n.bike_id AS entity_id, v.effective_from
    FROM landed_typed_bikes n LEFT JOIN bike_versions v ON v.bike_id = n.bike_id AND is_current
    WHERE age = 1 AND _dq_passed AND (
        effective_from IS NULL
        OR ifnull(n.status, '') <> ifnull(v.status, '')
        OR n.battery_level <> v.battery_level
        OR n.odometer_km <> v.odometer_km
        OR ifnull(n.firmware_version, '') <> ifnull(v.firmware_version, '')
    )
    UNION ALL
    SELECT 'users' AS domain, n.user_id AS entity_id, v.effective_from
    FROM landed_typed_users n LEFT JOIN user_versions v ON v.user_id = n.user_id AND is_current
    WHERE age = 1 AND _dq_passed AND (
        effective_from IS NULL
        OR ifnull(n.customer_name, '') <> ifnull(v.customer_name, '')
        OR ifnull(n.region, '') <> ifnull(v.region, '')
        OR ifnull(n.kyc_status, '') <> ifnull(v.kyc_status, '')
        OR ifnull(n.city, '') <> ifnull(v.city, '')
    )
)
SELECT domain, entity_id, 'closed' AS action, effective_from, TIMESTAMP '2025-04-08' AS effective_to
FROM changed WHERE effective_from IS NOT NULL
UNION ALL
SELECT domain, entity_id, 'inserted', TIMESTAMP '2025-04-08', NULL FROM changed
