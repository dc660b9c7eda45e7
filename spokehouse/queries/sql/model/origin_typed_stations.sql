-- Every delivered row, typed and judged. Of one id's rows, the newest has the least age.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY
               _loaded_at DESC, ends_with(_source_file, '_inc.csv') DESC, station_name DESC NULLS LAST,
               latitude DESC NULLS LAST, longitude DESC NULLS LAST, capacity DESC NULLS LAST,
               neighborhood DESC NULLS LAST, city_zone DESC NULLS LAST, install_date DESC NULLS LAST,
               status DESC NULLS LAST, _source_file DESC, _load_id DESC
           ) AS age
    FROM origin_stations
),
converted AS (
    SELECT station_id, station_name, as_number(r.latitude) AS latitude, as_number(r.longitude) AS longitude,
           as_integer(r.capacity) AS capacity, neighborhood, city_zone, as_date(r.install_date) AS install_date,
           status,
           _source_file, _loaded_at, _load_id, age, r AS delivered
    FROM ranked r
)
SELECT *,
       [flag FOR flag IN [
           CASE WHEN station_id IS NULL OR station_id = '' THEN 'MISSING_STATION_ID' END,
           CASE WHEN latitude IS NULL THEN 'INVALID_LATITUDE' END,
           CASE WHEN longitude IS NULL THEN 'INVALID_LONGITUDE' END,
           CASE WHEN capacity IS NULL OR capacity <= 0 THEN 'INVALID_CAPACITY' END,
           CASE WHEN city_zone IS NULL OR city_zone = '' THEN 'MISSING_CITY_ZONE' END
       ] IF flag IS NOT NULL] AS _dq_flags,
       len(_dq_flags) = 0 AS _dq_passed,
       age = min(age) OVER (PARTITION BY station_id, _loaded_at) AS newest_in_load
FROM converted
