-- uses: city_hours
SELECT city_id,
       lag(hour_start) OVER (PARTITION BY city_id ORDER BY hour_start) + INTERVAL 1 HOUR
           AS first_missing_hour,
       hour_start - INTERVAL 1 HOUR AS last_missing_hour,
       date_diff('hour', first_missing_hour, hour_start) AS hours_missing
FROM city_hours
QUALIFY hours_missing > 0
