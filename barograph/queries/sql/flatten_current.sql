-- uses: call_entries
SELECT request_id, city_name, latitude, longitude, fetched_at, local_time,
       temperature_2m, relative_humidity_2m, precipitation, weather_code, wind_speed_10m
FROM call_entries
WHERE feed = 'live'
