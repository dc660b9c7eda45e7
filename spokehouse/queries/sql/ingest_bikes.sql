-- free: _load_id
SELECT * EXCLUDE (_load_id) FROM landed_bikes
