-- The hourly fact as made from staging, and as made from the topic.
-- uses: valid_readings, code_labels
SELECT origin, city_id, reading_time, temperature_c, humidity_pct,
       coalesce(precipitation_mm, 0) AS precipitation_mm,
       coalesce(wind_speed_kmh, 0) AS wind_speed_kmh,
       coalesce(label, 'Unknown') AS weather_category
FROM valid_readings
JOIN dim_city USING (city_name)
LEFT JOIN code_labels USING (weather_code)
WHERE recency = 1
