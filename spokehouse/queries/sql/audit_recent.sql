SELECT log_id, started_at::DATE AS run_date, layer, domain, operation, rows_processed, rows_inserted, status,
       error_message
FROM audit_log
QUALIFY row_number() OVER (ORDER BY started_at DESC, log_id DESC) <= 15
