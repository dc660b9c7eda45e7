-- free: batch_id, started_at, finished_at, duration_sec
WITH counts AS (
    SELECT domain, step_no AS place, count(*) AS delivered, count(*) FILTER (age = 1) AS kept,
           count(*) FILTER (age = 1 AND _dq_passed) AS passing
    FROM judged_rows JOIN domains USING (domain)
    GROUP BY ALL
),
steps(place, layer, domain, operation, rows_processed, rows_inserted) AS (
    SELECT 2 * place, 'VALIDATED', domain, 'VALIDATE', delivered, kept FROM counts
    UNION ALL SELECT 2 * place + 1, 'RAW', domain, 'TRUNCATE_RAW', delivered, 0 FROM counts
    UNION ALL SELECT 10 + place, 'CURATED', domain, if(domain = 'rentals', 'MERGE', 'SCD2_MERGE'), passing, passing
              FROM counts WHERE passing > 0
    UNION ALL SELECT 21, 'ANALYTICS', 'rentals', 'KPI', 0, 1
    UNION ALL SELECT 22, 'ANALYTICS', 'stations', 'KPI', 0, count(*)
              FROM raw_typed_stations WHERE age = 1 AND _dq_passed
    UNION ALL SELECT 23, 'ANALYTICS', 'users', 'KPI', 0, 1
    UNION ALL SELECT 24, 'ANALYTICS', 'bikes', 'KPI', 0, 1
    UNION ALL SELECT 25, 'ANALYTICS', 'rentals', 'KPI', 0, count(*)
              FROM (SELECT DISTINCT channel, plan_type FROM raw_typed_rentals WHERE age = 1 AND _dq_passed)
)
SELECT (row_number() OVER (ORDER BY place))::INT AS step_no, * EXCLUDE (place), 'SUCCESS' AS status
FROM steps
