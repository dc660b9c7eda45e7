WITH files AS (SELECT file_path AS _source_file, min(arrived_at)::DATE AS day FROM landing_lines GROUP BY ALL),
days AS (
    SELECT day, count(*) AS rows_drained
    FROM parsed_lines JOIN files ON file_path = _source_file
    WHERE domain IS NOT NULL AND NOT is_broken
    GROUP BY day
),
-- What is stored at the start counts as the offer of a day before all others.
offered(kind, id, day, age, is_valid, tracked, is_healthy) AS (
    SELECT 'station', station_id, day, age, _dq_passed,
           concat(station_name, '|', capacity, '|', city_zone, '|', status), false
    FROM (FROM landed_typed_stations JOIN files USING (_source_file)
          UNION ALL BY NAME FROM station_versions WHERE is_current)
    UNION ALL
    SELECT 'bike', bike_id, day, age, _dq_passed,
           [ifnull(status, ''), battery_level::TEXT, (odometer_km + 0)::TEXT, ifnull(firmware_version, '')]::TEXT,
           odometer_km < 50000 AND status <> 'maintenance' AND NOT (bike_type = 'ebike' AND battery_level < 25)
    FROM (FROM landed_typed_bikes JOIN files USING (_source_file) UNION ALL BY NAME FROM bike_versions WHERE is_current)
    UNION ALL
    SELECT 'user', user_id, day, age, _dq_passed, concat(customer_name, '|', region, '|', kyc_status, '|', city), false
    FROM (FROM landed_typed_users JOIN files USING (_source_file) UNION ALL BY NAME FROM user_versions WHERE is_current)
),
openings AS (
    SELECT kind, id, ifnull(day, DATE '-infinity') AS opened, is_healthy
    FROM (FROM offered QUALIFY age IS NOT DISTINCT FROM min(age) OVER (PARTITION BY kind, id, day))
    WHERE is_valid IS NOT FALSE
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY kind, id ORDER BY opened)
),
versions AS (
    SELECT *, lead(opened, 1, DATE 'infinity') OVER (PARTITION BY kind, id ORDER BY opened) AS closed FROM openings
),
new_rides AS (
    FROM (FROM landed_typed_rentals JOIN files USING (_source_file)
          QUALIFY age = min(age) OVER (PARTITION BY rental_id, day))
    WHERE _dq_passed AND rental_id NOT IN (SELECT rental_id FROM rental_facts)
    QUALIFY day = min(day) OVER (PARTITION BY rental_id)
),
-- A stored fact names its rider or station here only if it is tied to their current version.
rides AS (
    SELECT day, user_id, bike_id, start_station_id, start_time, price, channel, plan_type, is_flagged FROM new_rides
    UNION ALL
    SELECT DATE '-infinity', u.user_id, NULL, s.station_id, start_time, price, channel, plan_type, is_flagged
    FROM rental_facts f
    LEFT JOIN user_versions u ON u.user_id = f.user_id AND u.is_current AND u.effective_from <= _curated_at
    LEFT JOIN station_versions s ON s.station_id = start_station_id AND s.is_current AND s.effective_from <= _curated_at
),
tied AS (
    SELECT r.*, u.closed AS user_closed, b.closed AS bike_closed, s.closed AS station_closed
    FROM rides r
    LEFT JOIN versions u ON u.kind = 'user' AND u.id = user_id AND u.opened <= day AND day < u.closed
    LEFT JOIN versions b ON b.kind = 'bike' AND b.id = bike_id AND b.opened <= day AND day < b.closed
    LEFT JOIN versions s ON s.kind = 'station' AND s.id = start_station_id AND s.opened <= day AND day < s.closed
)
SELECT day AS snapshot_date, rows_drained, 0::BIGINT AS rows_pending,
       (SELECT count(*) FROM versions WHERE opened = d.day) AS versions_inserted,
       (SELECT count(*) FROM versions WHERE closed = d.day) AS versions_closed,
       (SELECT count(*) FROM tied t WHERE t.day = d.day) AS facts_inserted,
       (SELECT count(*) FROM tied t
        WHERE t.day = d.day AND (user_closed IS NULL OR bike_closed IS NULL OR station_closed IS NULL)) AS facts_unlinked,
       (SELECT sum((is_flagged IS TRUE)::INT)::BIGINT FROM tied t WHERE t.day <= d.day) AS flagged_rentals,
       (SELECT count(DISTINCT user_id) FROM tied t
        WHERE t.day <= d.day AND d.day < user_closed AND start_time >= d.day - 30) AS active_last_30d,
       (SELECT sum((is_healthy IS TRUE)::INT)::BIGINT FROM versions
        WHERE kind = 'bike' AND opened <= d.day AND d.day < closed) AS healthy_bikes,
       (SELECT count(*) FROM tied t
        WHERE t.day <= d.day AND d.day < station_closed AND start_time::DATE = d.day) AS station_starts,
       (SELECT ifnull(as_money(revenue), 0)
        FROM (SELECT as_money(price) AS revenue FROM tied t WHERE t.day <= d.day GROUP BY channel, plan_type))
           AS total_revenue
FROM days d
