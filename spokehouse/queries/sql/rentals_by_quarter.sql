SELECT year(ride_date)::INT AS year, quarter(ride_date)::INT AS quarter,
       format('{} Q{}', year(ride_date), quarter(ride_date)) AS period, count(*) AS rentals, as_money(price) AS revenue
FROM calendar_facts
GROUP BY ALL
