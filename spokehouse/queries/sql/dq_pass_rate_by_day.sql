WITH counts AS (
    SELECT domain, _loaded_at::DATE AS load_date, count(*) AS delivered, count(*) FILTER (newest_in_load) AS judged,
           count(*) FILTER (newest_in_load AND _dq_passed) AS passed
    FROM judged_rows
    GROUP BY ALL
)
SELECT domain, load_date, delivered AS raw_rows, judged AS judged_rows, passed AS passed_rows,
       as_percentage(passed, judged) AS pass_rate
FROM counts
