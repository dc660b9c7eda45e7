SELECT * EXCLUDE (snapshot_date) FROM last_availability WHERE pct_time_available < 50
