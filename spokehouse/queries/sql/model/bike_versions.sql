WITH offers AS (
    SELECT *,
           row(ifnull(status, ''), battery_level, odometer_km, ifnull(firmware_version, ''))
               AS tracked
    FROM raw_typed_bikes
    WHERE newest_in_load AND _dq_passed
),
openings AS (
    SELECT * FROM offers QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY bike_id ORDER BY _loaded_at)
)
SELECT bike_id, bike_type, status, purchase_date, last_service_date, odometer_km, battery_level, firmware_version,
       _loaded_at AS effective_from,
       lead(_loaded_at) OVER (PARTITION BY bike_id ORDER BY _loaded_at) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
