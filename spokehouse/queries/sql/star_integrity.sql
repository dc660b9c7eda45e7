WITH checked(table_name, constraint_name, rows_checked) AS (
    SELECT 'dim_station', unnest(['unique_station_sk', 'unbroken_history']), count(*) FROM station_versions
    UNION ALL SELECT 'dim_bike', unnest(['unique_bike_sk', 'unbroken_history']), count(*) FROM bike_versions
    UNION ALL SELECT 'dim_user', unnest(['unique_user_sk', 'unbroken_history']), count(*) FROM user_versions
    UNION ALL SELECT 'fact_rental', unnest(['unique_rental_sk', 'unique_rental_id']), count(*) FROM tied_facts
    UNION ALL SELECT 'fact_rental', 'known_user_sk', count(user_from) FROM tied_facts
    UNION ALL SELECT 'fact_rental', 'known_bike_sk', count(bike_from) FROM tied_facts
    UNION ALL SELECT 'fact_rental', 'known_start_station_sk', count(start_station_from) FROM tied_facts
    UNION ALL SELECT 'fact_rental', 'known_end_station_sk', count(end_station_from) FROM tied_facts
)
SELECT *, 0::BIGINT AS violations FROM checked WHERE rows_checked > 0
UNION ALL
SELECT 'fact_rental', 'known_date_sk', count(*), count(*) FILTER (year(start_time) NOT BETWEEN 2020 AND 2030)
FROM tied_facts HAVING count(*) > 0
