WITH RECURSIVE known AS (SELECT DISTINCT station_id FROM station_versions),
trips AS (
    SELECT start_station_id AS here, end_station_id AS there FROM rental_facts
    WHERE start_station_id <> end_station_id AND start_station_id IN (FROM known) AND end_station_id IN (FROM known)
),
links AS (
    SELECT here, there FROM (FROM trips UNION ALL SELECT there, here FROM trips) GROUP BY ALL HAVING count(*) >= 2
),
reach(station_id, reached) AS (
    SELECT station_id, station_id FROM known
    UNION
    SELECT station_id, there FROM reach JOIN links ON here = reached
)
SELECT station_id, min(reached) AS area_id, count(*) AS area_stations FROM reach GROUP BY ALL
