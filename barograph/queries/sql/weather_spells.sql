-- uses: adjacent_readings
WITH numbered AS (
    SELECT *,
           sum(if(previous_label = weather_category
                  AND previous_time >= reading_time - INTERVAL 1 HOUR, 0, 1))
               OVER (PARTITION BY city_id ORDER BY reading_time) AS spell
    FROM adjacent_readings
)
SELECT city_id, min(reading_time) AS first_time, max(reading_time) AS last_time, weather_category,
       count(*) AS readings,
       last(CASE WHEN next_time <= reading_time + INTERVAL 1 HOUR THEN next_label END
            ORDER BY reading_time) AS next_category
FROM numbered
GROUP BY city_id, spell, weather_category
