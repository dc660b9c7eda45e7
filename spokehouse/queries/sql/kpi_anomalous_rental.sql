SELECT DATE '2025-03-31' AS snapshot_date, *, NULL::VARCHAR[] AS top_rules_hit FROM closing_anomalies
