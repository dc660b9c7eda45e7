SELECT role, user_id, effective_from, is_current, customer_name, region, '***MASKED***' AS email,
       'XXXXXX' || right(v.phone, 4) AS phone
FROM user_versions v JOIN regional_roles ON upper(region) = sees
