-- uses: feed_readings
SELECT city_name, reading_time, feed, fetched_at,
       temperature_2m, relative_humidity_2m, precipitation, weather_code, wind_speed_10m,
       count(*) FILTER (feed = 'live') OVER copies AS live_copies,
       count(*) FILTER (feed = 'history') OVER copies AS history_copies
FROM feed_readings
WINDOW copies AS (PARTITION BY city_name, reading_time)
QUALIFY row_number() OVER (copies ORDER BY fetched_at DESC, feed = 'live' DESC, recency) = 1
