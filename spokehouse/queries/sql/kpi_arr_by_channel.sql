SELECT DATE '2025-03-31' AS snapshot_date, * EXCLUDE (scaled) FROM channel_revenue
