-- free: user_sk
SELECT * FROM user_versions
