SELECT DATE '2025-03-31' AS snapshot_date, * FROM closing_fleet
