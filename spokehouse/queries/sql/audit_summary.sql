SELECT layer, domain, status, count(*) AS step_count,
       sum(ifnull(rows_processed, 0))::BIGINT AS rows_processed, sum(ifnull(rows_inserted, 0))::BIGINT AS rows_inserted,
       avg(duration_sec) AS avg_duration_sec, max(duration_sec) AS max_duration_sec, max(started_at) AS last_started_at
FROM audit_log
GROUP BY ALL
