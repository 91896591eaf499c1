-- The daily fact as made from staging, from the topic and from the hourly history.
-- uses: cleaned_readings
WITH counted AS (
    SELECT *, reading_time::DATE AS reading_date,
           count(*) OVER (
               PARTITION BY origin, city_id, reading_time::DATE, weather_category
           ) AS alike
    FROM (FROM cleaned_readings UNION ALL BY NAME SELECT 'history' AS origin, * FROM hourly_facts)
)
SELECT origin, city_id, reading_date,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS avg_temperature_c, sum(precipitation_mm) AS total_precipitation_mm,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh,
       first(weather_category ORDER BY alike DESC, weather_category) AS dominant_weather_category
FROM counted
GROUP BY ALL
