SELECT ride_date, count(*) AS rentals FROM rental_facts GROUP BY ALL
