SELECT month(ride_date)::INT AS month, monthname(ride_date) AS month_name, count(*) AS rentals
FROM calendar_facts
GROUP BY ALL
