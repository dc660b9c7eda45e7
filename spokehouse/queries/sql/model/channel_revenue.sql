SELECT ifnull(f.channel, 'unknown') AS channel, ifnull(f.plan_type, 'unknown') AS plan_type,
       count(*) AS total_rentals, as_money(price) AS total_revenue,
       (sum(price::DECIMAL(28, 8)) * 100000000)::HUGEINT AS scaled,
       as_percentage(scaled, total_rentals::HUGEINT * 10000000000) AS avg_rental_rev
FROM rental_facts f
GROUP BY f.channel, f.plan_type
