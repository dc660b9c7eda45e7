SELECT region, count(DISTINCT v.user_id) AS total_registered, count(DISTINCT f.user_id) AS active_by_id,
       count(DISTINCT f.user_id) FILTER (_curated_at >= effective_from) AS active_by_version,
       as_percentage(active_by_id, total_registered) AS engagement_ratio
FROM user_versions v LEFT JOIN rental_facts f ON f.user_id = v.user_id AND ride_date >= DATE '2025-03-01'
WHERE is_current
GROUP BY region
