-- uses: city_days
SELECT (floor(latitude / 5) * 5)::INT AS cell_latitude,
       (floor(longitude / 5) * 5)::INT AS cell_longitude, reading_date, count(*) AS cities,
       min(low) AS min_temperature_c, max(high) AS max_temperature_c,
       avg(mean) AS avg_temperature_c, avg(rain) AS avg_precipitation_mm
FROM city_days
JOIN dim_city USING (city_id)
GROUP BY ALL
