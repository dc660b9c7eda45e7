SELECT 4018::BIGINT AS calendar_rows, DATE '2020-01-01' AS first_date, DATE '2030-12-31' AS last_date,
       count(*) FILTER (year(ride_date) BETWEEN 2020 AND 2030) AS rentals_inside,
       count(*) - rentals_inside AS rentals_outside
FROM rental_facts
