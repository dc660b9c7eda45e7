-- Every delivered row, typed and judged. Of one id's rows, the newest has the least age.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY
               _loaded_at DESC, ends_with(_source_file, '_inc.csv') DESC, user_id DESC NULLS LAST,
               bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST,
               start_time DESC NULLS LAST, end_time DESC NULLS LAST, duration_sec DESC NULLS LAST,
               distance_km DESC NULLS LAST, price DESC NULLS LAST, plan_type DESC NULLS LAST,
               channel DESC NULLS LAST, device_info DESC NULLS LAST, start_gps DESC NULLS LAST,
               end_gps DESC NULLS LAST, is_flagged DESC NULLS LAST, _source_file DESC, _load_id DESC
           ) AS age,
           split_part(start_gps, ',', 1) AS start_lat_text, split_part(start_gps, ',', 2) AS start_lon_text,
           split_part(end_gps, ',', 1) AS end_lat_text, split_part(end_gps, ',', 2) AS end_lon_text
    FROM origin_rentals
),
converted AS (
    SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, as_time(r.start_time) AS start_time,
           as_time(r.end_time) AS end_time, as_integer(r.duration_sec) AS duration_sec,
           as_number(r.distance_km) AS distance_km, as_number(r.price) AS price, plan_type, channel, device_info,
           as_number(start_lat_text) AS start_lat, as_number(start_lon_text) AS start_lon,
           as_number(end_lat_text) AS end_lat, as_number(end_lon_text) AS end_lon,
           as_boolean(r.is_flagged) AS is_flagged,
           _source_file, _loaded_at, _load_id, age, r AS delivered
    FROM ranked r
)
SELECT *,
       [flag FOR flag IN [
           CASE WHEN rental_id IS NULL THEN 'MISSING_RENTAL_ID' END,
           CASE WHEN user_id IS NULL THEN 'MISSING_USER_ID' END,
           CASE WHEN bike_id IS NULL THEN 'MISSING_BIKE_ID' END,
           CASE WHEN start_station_id IS NULL THEN 'MISSING_START_STN' END,
           CASE WHEN start_time IS NULL THEN 'INVALID_START_TIME' END,
           CASE WHEN duration_sec < 0 THEN 'NEGATIVE_DURATION' END,
           CASE WHEN distance_km < 0 THEN 'NEGATIVE_DISTANCE' END
       ] IF flag IS NOT NULL] AS _dq_flags,
       len(_dq_flags) = 0 AND duration_sec IS NOT NULL AND distance_km IS NOT NULL AS _dq_passed,
       age = min(age) OVER (PARTITION BY rental_id, _loaded_at) AS newest_in_load
FROM converted
