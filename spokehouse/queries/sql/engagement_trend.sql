WITH days AS (SELECT _loaded_at::DATE AS snapshot_date FROM raw_users UNION SELECT _loaded_at::DATE FROM raw_rentals),
history AS (
    SELECT snapshot_date, count(v.user_id) AS total_registered,
           count(*) FILTER (EXISTS (
               FROM rental_facts f
               WHERE f.user_id = v.user_id AND _curated_at >= effective_from AND _curated_at::DATE <= snapshot_date
                   AND ride_date >= snapshot_date - 30
           )) AS active_last_30d
    FROM days LEFT JOIN user_versions v
        ON effective_from::DATE <= snapshot_date AND ifnull(effective_to::DATE, DATE 'infinity') > snapshot_date
    GROUP BY snapshot_date
)
SELECT *, as_percentage(active_last_30d, total_registered) AS engagement_ratio,
       snapshot_date = max(snapshot_date) OVER () AS is_latest
FROM history
