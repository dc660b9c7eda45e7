-- free: bike_sk
SELECT * FROM bike_versions
