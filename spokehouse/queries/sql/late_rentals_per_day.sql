WITH delays AS (
    SELECT ride_date, greatest(_curated_at::DATE - ride_date, 0) AS delay, if(delay > 0, price, 0) AS late_price
    FROM rental_facts
)
SELECT ride_date, count(*) AS rentals, count(*) FILTER (delay > 0) AS late_rentals, max(delay)::INT AS max_delay_days,
       ifnull(as_money(late_price), 0) AS late_revenue
FROM delays
GROUP BY ALL
