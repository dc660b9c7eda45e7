WITH pointers AS (
    SELECT rental_id, 'user_id' AS reference, user_id AS entity_id, _curated_at, 'users' AS domain
    FROM rental_facts
    UNION ALL
    SELECT rental_id, 'bike_id' AS reference, bike_id AS entity_id, _curated_at, 'bikes' AS domain
    FROM rental_facts
    UNION ALL
    SELECT rental_id, 'start_station_id' AS reference, start_station_id AS entity_id, _curated_at, 'stations' AS domain
    FROM rental_facts
    UNION ALL
    SELECT rental_id, 'end_station_id' AS reference, end_station_id AS entity_id, _curated_at, 'stations' AS domain
    FROM rental_facts
)
SELECT rental_id, reference, entity_id, _curated_at, min(effective_from) AS version_from
FROM pointers JOIN all_versions USING (domain, entity_id)
GROUP BY ALL
HAVING version_from > _curated_at
