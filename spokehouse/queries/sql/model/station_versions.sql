WITH offers AS (
    SELECT *,
           concat_ws('|', ifnull(station_name, ''), capacity, ifnull(city_zone, ''), ifnull(status, ''))
               AS tracked
    FROM raw_typed_stations
    WHERE newest_in_load AND _dq_passed
),
openings AS (
    SELECT * FROM offers
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY station_id ORDER BY _loaded_at)
)
SELECT station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone, install_date, status,
       _loaded_at AS effective_from,
       lead(_loaded_at) OVER (PARTITION BY station_id ORDER BY _loaded_at) AS effective_to,
       effective_to IS NULL AS is_current,
       md5(tracked) AS _hash_diff
FROM openings
