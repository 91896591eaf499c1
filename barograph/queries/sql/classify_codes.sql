-- uses: code_labels
SELECT r.weather_code, coalesce(label, 'Unknown') AS weather_category,
       count(*) AS readings, count(DISTINCT city_name) AS cities
FROM weather_readings r
LEFT JOIN code_labels USING (weather_code)
GROUP BY ALL
