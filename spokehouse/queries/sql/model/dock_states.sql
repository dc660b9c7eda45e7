SELECT station_id, reported_at,
       CASE WHEN bikes_available = 0 AND docks_free = 0 THEN 'closed' WHEN bikes_available = 0 THEN 'empty'
            WHEN docks_free = 0 THEN 'full' ELSE 'available' END AS state
FROM dock_readings
WHERE station_id IS NOT NULL AND reported_at IS NOT NULL AND bikes_available >= 0 AND docks_free >= 0
QUALIFY row_number() OVER (PARTITION BY station_id, reported_at ORDER BY bikes_available DESC, docks_free DESC) = 1
