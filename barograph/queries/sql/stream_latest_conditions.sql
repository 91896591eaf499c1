-- uses: stream_hourly_fact
SELECT * FROM stream_hourly_fact QUALIFY reading_time = max(reading_time) OVER (PARTITION BY city_id)
