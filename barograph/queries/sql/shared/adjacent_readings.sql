-- The hourly history, with what comes before and after each reading in its city.
SELECT *,
       lag(reading_time) OVER series AS previous_time, lead(reading_time) OVER series AS next_time,
       lag(temperature_c) OVER series AS previous_c, lead(temperature_c) OVER series AS next_c,
       lag(weather_category) OVER series AS previous_label,
       lead(weather_category) OVER series AS next_label,
       lead(wind_speed_kmh) OVER series AS next_wind
FROM hourly_facts
WINDOW series AS (PARTITION BY city_id ORDER BY reading_time)
