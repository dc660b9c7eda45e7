SELECT rental_id, f.price AS fact_price, n.price AS latest_price,
       round(n.price::DECIMAL(30, 8) - f.price::DECIMAL(30, 8), 2)::DOUBLE AS price_change,
       f.is_flagged AS fact_flagged, n.is_flagged AS latest_flagged, _loaded_at AS corrected_at
FROM rental_facts f JOIN raw_typed_rentals n USING (rental_id)
WHERE age = 1 AND _dq_passed AND (f.price IS DISTINCT FROM n.price OR f.is_flagged IS DISTINCT FROM n.is_flagged)
