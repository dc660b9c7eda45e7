SELECT if(isodow(ride_date) > 5, 'Weekend', 'Weekday') AS day_type, count(*) AS rentals, as_money(price) AS revenue
FROM calendar_facts
GROUP BY ALL
