-- uses: valid_readings, code_labels
WITH recovered AS (
    SELECT *, reading_time::DATE AS reading_date, coalesce(label, 'Unknown') AS category
    FROM valid_readings
    SEMI JOIN city_registry USING (city_name)
    ANTI JOIN dim_city USING (city_name)
    LEFT JOIN code_labels USING (weather_code)
    WHERE origin = 'staging' AND recency = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY city_name, reading_date, category) AS alike FROM recovered
)
SELECT city_name, reading_date,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS avg_temperature_c,
       sum(coalesce(precipitation_mm, 0)) AS total_precipitation_mm,
       avg(coalesce(wind_speed_kmh, 0)) AS avg_wind_speed_kmh,
       first(category ORDER BY alike DESC, category) AS dominant_weather_category
FROM counted
GROUP BY ALL
