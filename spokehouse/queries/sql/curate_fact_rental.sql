-- free: rental_sk, user_sk, bike_sk, start_station_sk, end_station_sk
SELECT * EXCLUDE (ride_date, date_sk, _curated_at),
       date_sk, 0::DOUBLE AS anomaly_score, NULL::VARCHAR[] AS anomaly_rules_hit, _curated_at
FROM tied_facts
