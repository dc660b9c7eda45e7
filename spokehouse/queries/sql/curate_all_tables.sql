SELECT domain, _loaded_at AS loaded_at, count(*) FILTER (newest_in_load AND _dq_passed) AS rows_valid,
       (SELECT count(*) FROM curated_entries c WHERE c.domain = r.domain AND effective_from = _loaded_at)
           AS rows_inserted,
       (SELECT count(*) FROM curated_entries c WHERE c.domain = r.domain AND effective_to = _loaded_at)
           AS rows_closed
FROM judged_rows r
GROUP BY domain, _loaded_at
