SELECT domain, _load_id AS load_id, min(_loaded_at) AS loaded_at, count(*) AS pending_rows,
       (SELECT count(DISTINCT attempted_at) FROM load_ledger l
        WHERE l.load_id = r._load_id AND l.domain = r.domain AND status = 'FAILED') AS failed_attempts
FROM judged_rows r
WHERE NOT EXISTS (FROM load_ledger l WHERE l.load_id = r._load_id AND l.domain = r.domain AND status = 'SUCCESS')
GROUP BY domain, _load_id
