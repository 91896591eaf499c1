-- uses: adjacent_readings
WITH numbered AS (
    SELECT *,
           sum(if(previous_c = temperature_c AND previous_time >= reading_time - INTERVAL 1 HOUR,
                  0, 1)) OVER (PARTITION BY city_id ORDER BY reading_time) AS run
    FROM adjacent_readings
)
SELECT city_id, min(reading_time) AS first_time, max(reading_time) AS last_time, temperature_c,
       count(*) AS readings
FROM numbered
GROUP BY city_id, run, temperature_c
HAVING last_time >= first_time + INTERVAL 6 HOUR
