SELECT * FROM validated_rentals
