-- free: bike_sk, _hash_diff
SELECT * FROM bike_versions
