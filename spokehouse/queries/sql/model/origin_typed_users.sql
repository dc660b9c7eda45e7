-- Every delivered row, typed and judged. Of one id's rows, the newest has the least age.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
               _loaded_at DESC, ends_with(_source_file, '_inc.csv') DESC, customer_name DESC NULLS LAST,
               dob DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
               address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST,
               kyc_status DESC NULLS LAST, registration_date DESC NULLS LAST, is_student DESC NULLS LAST,
               corporate_id DESC NULLS LAST, _source_file DESC, _load_id DESC
           ) AS age
    FROM origin_users
),
converted AS (
    SELECT user_id, customer_name, as_date(r.dob) AS dob, gender, email, phone, address, city, state, region,
           kyc_status, as_date(r.registration_date) AS registration_date, as_boolean(r.is_student) AS is_student,
           corporate_id,
           _source_file, _loaded_at, _load_id, age, r AS delivered
    FROM ranked r
)
SELECT *,
       [flag FOR flag IN [
           CASE WHEN nullif(user_id, '') IS NULL THEN 'MISSING_USER_ID' END,
           CASE WHEN nullif(region, '') IS NULL THEN 'MISSING_REGION' END,
           CASE WHEN nullif(email, '') IS NULL THEN 'MISSING_EMAIL' END
       ] IF flag IS NOT NULL] AS _dq_flags,
       len(_dq_flags) = 0 AS _dq_passed,
       age = min(age) OVER (PARTITION BY user_id, _loaded_at) AS newest_in_load
FROM converted
