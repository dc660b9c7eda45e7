SELECT 'landed' AS _load_id, arrived_at AS _loaded_at, file_path AS _source_file,
       fields[1] AS user_id, fields[2] AS customer_name, fields[3] AS dob, fields[4] AS gender, fields[5] AS email,
       fields[6] AS phone, fields[7] AS address, fields[8] AS city, fields[9] AS state, fields[10] AS region,
       fields[11] AS kyc_status, fields[12] AS registration_date, fields[13] AS is_student,
       fields[14] AS corporate_id
FROM parsed_lines
WHERE domain = 'users' AND NOT is_broken
