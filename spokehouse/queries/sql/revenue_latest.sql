SELECT (SELECT max(_loaded_at)::DATE FROM raw_rentals) AS snapshot_date, * EXCLUDE (scaled) FROM channel_revenue
