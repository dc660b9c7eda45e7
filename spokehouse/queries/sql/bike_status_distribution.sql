SELECT status, count(*) AS bikes FROM bike_versions WHERE is_current GROUP BY ALL
