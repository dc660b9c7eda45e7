SELECT domain, step_no, if(count(age) = 0, 'SKIPPED', 'SUCCESS') AS status, count(age) AS rows_in,
       count(*) FILTER (age = 1) AS rows_kept,
       count(*) FILTER (age = 1 AND _dq_passed) AS rows_passed,
       count(*) FILTER (age = 1 AND NOT _dq_passed) AS rows_failed,
       if(domain = 'rentals', (SELECT count(*) FROM validated_rentals WHERE NOT _ref_checks_passed), 0) AS ref_failures
FROM domains LEFT JOIN judged_rows USING (domain)
GROUP BY domain, step_no
