-- uses: refresh_hourly_fact, refresh_warehouse
SELECT 'staged' AS stage, count(*) AS row_count FROM weather_raw
UNION ALL SELECT 'valid', count(*) FROM valid_readings WHERE origin = 'staging'
UNION ALL SELECT 'deduplicated', count(*) FROM valid_readings WHERE origin = 'staging' AND recency = 1
UNION ALL SELECT 'hourly', count(*) FROM refresh_hourly_fact
UNION ALL SELECT 'daily', count(*) FROM refresh_warehouse
