SELECT domain, flag, count(*) AS failed_rows, as_percentage(failed_rows, all_rows) AS pct_of_rows
FROM (
    SELECT domain, unnest(if(len(_dq_flags) = 0, ['NO_FLAG'], _dq_flags)) AS flag
    FROM validated_rows WHERE NOT _dq_passed
)
JOIN (SELECT domain, count(*) AS all_rows FROM validated_rows GROUP BY ALL) USING (domain)
GROUP BY domain, flag, all_rows
