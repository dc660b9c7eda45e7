SELECT v.user_id, region, count(rental_id) AS total_rentals, max(ride_date) AS last_rental,
       as_money(price) AS total_spent
FROM user_versions v LEFT JOIN rental_facts f ON f.user_id = v.user_id AND _curated_at >= effective_from
WHERE is_current
GROUP BY ALL
