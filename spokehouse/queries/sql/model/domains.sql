SELECT * FROM (VALUES ('stations', 1, 9), ('bikes', 2, 8), ('users', 3, 14), ('rentals', 4, 16))
    AS listed(domain, step_no, expected_fields)
