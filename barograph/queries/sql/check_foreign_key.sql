SELECT city_name, count(*) AS orphan_rows, r.latitude IS NOT NULL AS in_registry,
       r.latitude, r.longitude
FROM weather_readings
LEFT JOIN city_registry r USING (city_name)
WHERE city_name IS NOT NULL AND city_name NOT IN (SELECT city_name FROM dim_city)
GROUP BY ALL
