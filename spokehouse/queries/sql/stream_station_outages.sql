WITH with_end AS (
    SELECT *, (SELECT min(reported_at) FROM dock_states n
               WHERE n.station_id = r.station_id AND n.reported_at > r.reported_at AND n.state <> r.state) AS ended_at
    FROM dock_states r
    WHERE state <> 'available'
)
SELECT station_id, min(reported_at) AS started_at, ended_at, state, count(*) AS readings FROM with_end GROUP BY ALL
