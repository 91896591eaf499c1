-- uses: feed_readings
WITH errors AS (
    SELECT f.forecast_hour, f.temperature_2m - o.temperature_2m AS miss
    FROM call_entries f
    JOIN feed_readings o USING (city_name, reading_time)
    WHERE f.forecast_hour IS NOT NULL AND o.feed = 'live' AND o.recency = 1
)
SELECT forecast_hour, count(*) AS pairs,
       avg(miss) AS bias_c, avg(abs(miss)) AS mae_c, sqrt(avg(miss * miss)) AS rmse_c
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
