WITH marked AS (
    SELECT *, _load_id IN (SELECT load_id FROM load_ledger WHERE domain = 'rentals' AND status = 'SUCCESS') AS consumed
    FROM raw_typed_rentals
)
SELECT rental_id,
       CASE WHEN consumed THEN 'unchanged' WHEN bool_or(consumed) OVER rental THEN 'updated' ELSE 'inserted' END
           AS action,
       _loaded_at, _source_file, price, _dq_passed
FROM marked
WINDOW rental AS (PARTITION BY rental_id)
QUALIFY age = 1 AND NOT bool_and(consumed) OVER rental
