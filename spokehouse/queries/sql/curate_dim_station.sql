-- free: station_sk
SELECT * FROM station_versions
