SELECT ride_date, as_money(price) AS revenue FROM rental_facts GROUP BY ALL
