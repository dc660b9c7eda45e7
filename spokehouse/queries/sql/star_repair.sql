WITH distinct_versions(table_name, sk, entity_id, effective_from) AS (
    SELECT 'legacy_dim_station', station_sk, station_id, effective_from FROM (SELECT DISTINCT * FROM legacy_dim_station)
    UNION ALL SELECT 'legacy_dim_bike', bike_sk, bike_id, effective_from FROM (SELECT DISTINCT * FROM legacy_dim_bike)
    UNION ALL SELECT 'legacy_dim_user', user_sk, user_id, effective_from FROM (SELECT DISTINCT * FROM legacy_dim_user)
),
sound_versions AS (
    SELECT *, min(sk) OVER (PARTITION BY table_name, entity_id, effective_from) AS survivor
    FROM (FROM distinct_versions QUALIFY count(*) OVER (PARTITION BY table_name, sk) = 1)
    WHERE entity_id IS NOT NULL AND effective_from IS NOT NULL
),
sound_facts AS (
    FROM (FROM (SELECT DISTINCT * FROM legacy_fact_rental) QUALIFY count(*) OVER (PARTITION BY rental_sk) = 1)
    WHERE rental_id IS NOT NULL
    QUALIFY rental_sk = min(rental_sk) OVER (PARTITION BY rental_id)
)
SELECT table_name, sk, entity_id, effective_from,
       lead(effective_from) OVER (PARTITION BY table_name, entity_id ORDER BY effective_from) AS effective_to,
       effective_to IS NULL AS is_current
FROM sound_versions WHERE sk = survivor
UNION ALL BY NAME
SELECT 'legacy_fact_rental' AS table_name, rental_sk AS sk, rental_id AS entity_id,
       (SELECT survivor FROM sound_versions v WHERE v.table_name = 'legacy_dim_user' AND v.sk = f.user_sk) AS user_sk,
       (SELECT survivor FROM sound_versions v WHERE v.table_name = 'legacy_dim_bike' AND v.sk = f.bike_sk) AS bike_sk,
       (SELECT survivor FROM sound_versions v WHERE v.table_name = 'legacy_dim_station' AND v.sk = f.start_station_sk)
           AS start_station_sk,
       (SELECT survivor FROM sound_versions v WHERE v.table_name = 'legacy_dim_station' AND v.sk = f.end_station_sk)
           AS end_station_sk,
       if(date_sk BETWEEN 20200101 AND 20301231 AND try_strptime(date_sk::TEXT, '%Y%m%d') IS NOT NULL, date_sk, NULL)
           AS date_sk
FROM sound_facts f
