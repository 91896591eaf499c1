-- uses: feed_readings
WITH last_in_hour AS (
    SELECT *, reading_time - to_seconds(utc_offset_seconds) AS instant,
           date_trunc('hour', instant) AT TIME ZONE 'UTC' AS utc_hour
    FROM feed_readings
    WHERE feed = 'live' AND utc_offset_seconds IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, utc_hour ORDER BY instant DESC, fetched_at DESC, request_id DESC
    ) = 1
)
SELECT utc_hour, count(*) AS cities,
       first(city_name ORDER BY temperature_2m DESC, city_name) AS hottest_city,
       max(temperature_2m) AS max_temperature_c,
       first(city_name ORDER BY temperature_2m, city_name) AS coldest_city,
       min(temperature_2m) AS min_temperature_c
FROM last_in_hour
GROUP BY ALL
