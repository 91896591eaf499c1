SELECT city_name,
       CASE WHEN local_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d)?'
            THEN try_cast(local_time AS TIMESTAMP) END AS reading_time,
       count(*) AS copies,
       count(DISTINCT (
           temperature_2m, relative_humidity_2m, precipitation, weather_code, wind_speed_10m
       )) AS variants
FROM weather_readings
WHERE city_name IS NOT NULL AND reading_time IS NOT NULL
GROUP BY ALL
HAVING copies > 1
