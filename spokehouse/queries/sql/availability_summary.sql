WITH totals AS (
    SELECT count(*) AS stations, sum(round(pct_time_available * 100)::HUGEINT) AS hundredths,
           count(*) FILTER (pct_time_available < 50) AS low
    FROM last_availability
)
SELECT stations AS stations_monitored,
       (sign(hundredths) * ((abs(hundredths) + 5 * stations) // (10 * stations)))::DOUBLE / 10 AS avg_availability,
       low AS stations_below_50
FROM totals
