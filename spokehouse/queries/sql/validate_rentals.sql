SELECT * EXCLUDE (_loaded_at) FROM validated_rentals
