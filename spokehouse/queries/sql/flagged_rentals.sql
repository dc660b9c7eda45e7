SELECT rental_id, ride_date, channel, plan_type, price, duration_sec, distance_km, 0::DOUBLE AS anomaly_score
FROM rental_facts
WHERE is_flagged
QUALIFY row_number() OVER (ORDER BY start_time DESC, rental_id) <= 50
