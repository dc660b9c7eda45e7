SELECT * FROM all_versions
UNION ALL
SELECT 'rentals', rental_id, _curated_at, NULL FROM rental_facts
