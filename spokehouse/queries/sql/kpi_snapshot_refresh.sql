WITH runs AS (
    FROM (VALUES (DATE '2025-03-30', TIMESTAMP '2025-03-31'), (DATE '2025-03-31', TIMESTAMP 'infinity'))
        AS listed(snapshot_date, cutoff)
),
seen AS (FROM runs JOIN rental_facts ON _curated_at < cutoff),
figures AS (
    SELECT 'kpi_anomalous_rental' AS kpi, snapshot_date,
           (SELECT count(*) FROM seen WHERE seen.cutoff = runs.cutoff AND is_flagged)::DOUBLE AS figure
    FROM runs
    UNION ALL
    SELECT 'kpi_station_availability', snapshot_date,
           (SELECT count(*) FROM seen
            WHERE seen.cutoff = runs.cutoff AND start_station_id = station_id AND ride_date = runs.snapshot_date
                AND _curated_at >= effective_from)
    FROM runs JOIN station_versions ON effective_from < cutoff AND ifnull(effective_to >= cutoff, true)
    UNION ALL
    SELECT 'kpi_rider_engagement', snapshot_date,
           (SELECT count(DISTINCT user_id) FROM seen JOIN user_versions USING (user_id)
            WHERE seen.cutoff = runs.cutoff AND ifnull(effective_to >= seen.cutoff, true)
                AND _curated_at >= effective_from AND ride_date >= seen.snapshot_date - 30)
    FROM runs
    UNION ALL
    SELECT 'kpi_fleet_health', snapshot_date,
           (SELECT sum(is_healthy) FROM bike_conditions
            WHERE effective_from < cutoff AND ifnull(effective_to >= cutoff, true))
    FROM runs
    UNION ALL
    SELECT 'kpi_arr_by_channel', snapshot_date, as_money(price) FROM seen GROUP BY snapshot_date, channel, plan_type
)
SELECT kpi, snapshot_date, count(*) AS row_count, ifnull(as_money(figure), 0) AS total
FROM figures
GROUP BY ALL
