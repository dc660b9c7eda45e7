SELECT strftime(day, '%Y%m%d')::INT AS date_sk, day::DATE AS full_date, year(day)::INT AS year,
       quarter(day)::INT AS quarter, month(day)::INT AS month, monthname(day) AS month_name,
       weekofyear(day)::INT AS week_of_year, isodow(day)::INT AS day_of_week, dayname(day) AS day_name,
       isodow(day) > 5 AS is_weekend, EXISTS (FROM holidays WHERE holiday_date = day::DATE) AS is_holiday
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS days(day)
