WITH totals AS (
    SELECT ifnull(sum(round(total_revenue * 100)::HUGEINT), 0) AS cents,
           ifnull(sum(total_rentals), 0)::BIGINT AS rentals
    FROM channel_revenue
)
SELECT cents::DOUBLE / 100 AS total_revenue, rentals AS total_rentals,
       ifnull(as_percentage(cents, rentals * 10000), 0) AS avg_per_rental
FROM totals
