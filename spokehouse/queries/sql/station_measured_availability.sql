WITH spans AS (
    SELECT *, lead(reported_at, 1, reported_at::DATE + INTERVAL 1 DAY)
                  OVER (PARTITION BY station_id ORDER BY reported_at) AS until
    FROM dock_states
),
days AS (
    SELECT *, epoch_us(least(until, midnight + INTERVAL 1 DAY)) // 1000000
              - epoch_us(greatest(reported_at, midnight)) // 1000000 AS seconds
    FROM (SELECT *, unnest(range(reported_at::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM spans)
),
totals AS (
    SELECT station_id, midnight::DATE AS day, sum(seconds)::BIGINT AS observed_seconds,
           sum(if(state = 'empty', seconds, 0))::BIGINT AS empty_seconds,
           sum(if(state = 'full', seconds, 0))::BIGINT AS full_seconds,
           sum(if(state = 'closed', seconds, 0))::BIGINT AS closed_seconds,
           sum(if(state = 'available', seconds, 0))::BIGINT AS available
    FROM days GROUP BY ALL
)
SELECT * EXCLUDE (available), as_percentage(available, observed_seconds) AS pct_time_available FROM totals
