SELECT * FROM daily_availability
