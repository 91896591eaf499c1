WITH RECURSIVE states AS (
    SELECT DISTINCT city_id, weather_category FROM hourly_facts
), moves AS (
    SELECT a.city_id, a.weather_category, b.weather_category AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.city_id, a.weather_category) AS chance
    FROM hourly_facts a
    JOIN hourly_facts b
      ON b.city_id = a.city_id AND b.reading_time = a.reading_time + INTERVAL 1 HOUR
    GROUP BY 1, 2, 3
), walk AS (
    SELECT city_id, arg_max(weather_category, reading_time) AS weather_category, 0 AS step,
           1::DOUBLE AS probability
    FROM hourly_facts
    GROUP BY city_id
    UNION ALL
    SELECT city_id, coalesce(target, weather_category), step + 1,
           sum(probability * coalesce(chance, 1))
    FROM walk
    LEFT JOIN moves USING (city_id, weather_category)
    WHERE step < 24
    GROUP BY 1, 2, 3
)
SELECT city_id, weather_category, coalesce(probability, 0) AS probability
FROM states
LEFT JOIN (FROM walk WHERE step = 24) USING (city_id, weather_category)
