SELECT * FROM daily_availability QUALIFY snapshot_date = max(snapshot_date) OVER ()
