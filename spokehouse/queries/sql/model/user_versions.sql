WITH offers AS (
    SELECT *,
           concat_ws('|', ifnull(customer_name, ''), ifnull(region, ''), ifnull(kyc_status, ''), ifnull(city, ''))
               AS tracked
    FROM raw_typed_users
    WHERE newest_in_load AND _dq_passed
),
openings AS (
    SELECT * FROM offers QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY _loaded_at)
)
SELECT user_id, customer_name, dob, gender, email, phone, city, state, region, kyc_status, registration_date,
       is_student, corporate_id,
       _loaded_at AS effective_from,
       lead(_loaded_at) OVER (PARTITION BY user_id ORDER BY _loaded_at) AS effective_to,
       effective_to IS NULL AS is_current,
       md5(tracked) AS _hash_diff
FROM openings
