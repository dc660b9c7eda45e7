SELECT CASE WHEN ride_date IN (SELECT holiday_date FROM holidays) THEN 'Holiday'
            WHEN isodow(ride_date) > 5 THEN 'Weekend' ELSE 'Workday' END AS day_type,
       count(DISTINCT ride_date) AS ride_days, count(*) AS rentals,
       as_percentage(rentals, ride_days * 100) AS rentals_per_day, as_money(price) AS revenue
FROM calendar_facts
GROUP BY 1
