WITH history AS (
    SELECT snapshot_date, count(rental_id) AS total_rentals,
           if(total_rentals > 0, count(*) FILTER (is_flagged), NULL) AS flagged_rentals,
           as_percentage(flagged_rentals, total_rentals) AS anomaly_probability
    FROM (SELECT DISTINCT _loaded_at::DATE AS snapshot_date FROM raw_rentals)
    LEFT JOIN rental_facts ON _curated_at::DATE <= snapshot_date
    GROUP BY snapshot_date
)
SELECT *, round(anomaly_probability - lag(anomaly_probability) OVER (ORDER BY snapshot_date), 2) AS delta,
       snapshot_date = max(snapshot_date) OVER () AS is_latest
FROM history
