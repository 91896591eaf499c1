-- uses: city_hours
SELECT h.city_id, hour_start, count(*) AS readings,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS avg_temperature_c, sum(precipitation_mm) AS total_precipitation_mm
FROM city_hours h
JOIN hourly_facts f
  ON f.city_id = h.city_id
 AND reading_time >= hour_start - INTERVAL 23 HOUR AND reading_time < hour_start + INTERVAL 1 HOUR
GROUP BY ALL
