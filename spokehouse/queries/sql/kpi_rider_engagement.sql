SELECT DATE '2025-03-31' AS snapshot_date, *, as_percentage(active_last_30d, total_registered) AS engagement_ratio
FROM closing_engagement
