SELECT * FROM judged_rows WHERE age = 1
