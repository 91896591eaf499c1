-- uses: adjacent_readings
WITH holds AS (
    SELECT *, least(next_time, reading_time + INTERVAL 1 HOUR) AS held_until,
           reading_time::DATE + unnest([0, 1]) AS reading_date
    FROM adjacent_readings
), weighted AS (
    SELECT *,
           epoch_us(least(held_until, reading_date + INTERVAL 1 DAY))
               - epoch_us(greatest(reading_time, reading_date::TIMESTAMP)) AS held
    FROM holds
)
SELECT city_id, reading_date, sum(held) / 1e6 AS covered_seconds,
       sum(temperature_c * held) / sum(held) AS avg_temperature_c,
       sum(wind_speed_kmh * held) / sum(held) AS avg_wind_speed_kmh
FROM weighted
WHERE held > 0
GROUP BY ALL
