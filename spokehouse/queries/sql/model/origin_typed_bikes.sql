-- Every delivered row, typed and judged. Of one id's rows, the newest has the least age.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY
               _loaded_at DESC, ends_with(_source_file, '_inc.csv') DESC, bike_type DESC NULLS LAST,
               status DESC NULLS LAST, purchase_date DESC NULLS LAST, last_service_date DESC NULLS LAST,
               odometer_km DESC NULLS LAST, battery_level DESC NULLS LAST, firmware_version DESC NULLS LAST,
               _source_file DESC, _load_id DESC
           ) AS age
    FROM origin_bikes
),
converted AS (
    SELECT bike_id, bike_type, status, as_date(r.purchase_date) AS purchase_date,
           as_date(r.last_service_date) AS last_service_date, as_number(r.odometer_km) AS odometer_km,
           as_integer(r.battery_level) AS battery_level, firmware_version,
           _source_file, _loaded_at, _load_id, age, r AS delivered
    FROM ranked r
)
SELECT *,
       [flag FOR flag IN [
           CASE WHEN bike_id IS NULL OR bike_id = '' THEN 'MISSING_BIKE_ID' END,
           CASE WHEN bike_type <> 'classic' AND bike_type <> 'ebike' THEN 'INVALID_BIKE_TYPE' END,
           CASE WHEN battery_level < 0 OR battery_level > 100 THEN 'BATTERY_OUT_OF_RANGE' END,
           CASE WHEN odometer_km < 0 THEN 'NEGATIVE_ODOMETER' END
       ] IF flag IS NOT NULL] AS _dq_flags,
       len(_dq_flags) = 0 AND bike_type IS NOT NULL AND battery_level IS NOT NULL AND odometer_km IS NOT NULL
           AS _dq_passed,
       age = min(age) OVER (PARTITION BY bike_id, _loaded_at) AS newest_in_load
FROM converted
