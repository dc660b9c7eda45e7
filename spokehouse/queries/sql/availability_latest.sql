SELECT * FROM last_availability
