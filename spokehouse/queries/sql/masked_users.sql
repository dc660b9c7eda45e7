SELECT role, user_id, customer_name, region,
       CASE WHEN r.email IS NULL OR role IN ('SYSADMIN', 'PIPELINE') THEN r.email
            WHEN role = 'ANALYST' AND r.email LIKE '%@%'
                THEN left(regexp_extract(r.email, '(?s)^(.*)@', 1), 2) || '***' || regexp_extract(r.email, '@[^@]*$')
            ELSE '***MASKED***' END AS email,
       if(role = 'OTHER', 'XXXXXX' || right(r.phone, 4), r.phone) AS phone
FROM (SELECT *, unnest(['SYSADMIN', 'PIPELINE', 'ANALYST', 'OTHER']) AS role FROM raw_typed_users WHERE age = 1) r
