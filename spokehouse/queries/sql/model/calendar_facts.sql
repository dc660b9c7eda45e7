SELECT * FROM rental_facts WHERE ride_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
