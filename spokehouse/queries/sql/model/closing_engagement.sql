SELECT count(*) AS total_registered,
       count(*) FILTER (EXISTS (
           FROM rental_facts f
           WHERE f.user_id = v.user_id AND ride_date >= DATE '2025-03-01' AND _curated_at >= effective_from
       )) AS active_last_30d
FROM user_versions v
WHERE is_current
