-- uses: feed_readings
SELECT city_name, count(*) AS pairs,
       avg(h.temperature_2m - l.temperature_2m) AS bias_c,
       avg(abs(h.temperature_2m - l.temperature_2m)) AS mean_abs_diff_c,
       max(abs(h.temperature_2m - l.temperature_2m)) AS max_abs_diff_c,
       count(*) FILTER (h.weather_code <> l.weather_code) AS code_changes
FROM feed_readings l
JOIN feed_readings h USING (city_name, reading_time)
WHERE l.feed = 'live' AND h.feed = 'history' AND l.recency = 1 AND h.recency = 1
GROUP BY ALL
