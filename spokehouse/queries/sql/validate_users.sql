SELECT user_id, customer_name, dob, gender, email, phone, address, city, state, region, kyc_status,
       registration_date, is_student, corporate_id, _dq_passed, _dq_flags, _source_file
FROM raw_typed_users
WHERE age = 1
