-- uses: adjacent_readings
WITH hours_after AS (
    SELECT *, date_trunc('hour', reading_time) + to_hours(unnest(range(1, 7))) AS grid_time
    FROM adjacent_readings
    WHERE next_time <= reading_time + INTERVAL 6 HOUR
), hours_between AS (
    SELECT *,
           (epoch_us(grid_time) - epoch_us(reading_time))
               / (epoch_us(next_time) - epoch_us(reading_time)) AS progress
    FROM hours_after
    WHERE grid_time < next_time
)
SELECT city_id, reading_time AS grid_time, temperature_c, wind_speed_kmh, weather_category,
       false AS interpolated
FROM hourly_facts
WHERE reading_time = date_trunc('hour', reading_time)
UNION ALL
SELECT city_id, grid_time, temperature_c + (next_c - temperature_c) * progress,
       wind_speed_kmh + (next_wind - wind_speed_kmh) * progress, weather_category, true
FROM hours_between
