SELECT count(*) AS total_rentals, sum((is_flagged IS TRUE)::INT)::BIGINT AS flagged_rentals,
       as_percentage(flagged_rentals, total_rentals) AS anomaly_probability
FROM rental_facts
