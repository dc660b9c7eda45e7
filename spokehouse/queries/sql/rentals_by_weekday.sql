SELECT isodow(ride_date)::INT AS day_of_week, dayname(ride_date) AS day_name, count(*) AS rentals
FROM calendar_facts
GROUP BY ALL
