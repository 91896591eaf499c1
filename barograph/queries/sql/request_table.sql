SELECT city_name, feed, latitude, longitude, 'auto' AS timezone, measures_param,
       'temperature_2m,relative_humidity_2m,precipitation,weather_code,wind_speed_10m' AS measures,
       past_days, forecast_days, timeout_seconds
FROM (
    SELECT *, 'live' AS feed, 'current' AS measures_param, 15 AS timeout_seconds
    FROM city_registry
    UNION ALL BY NAME
    SELECT *, 'history' AS feed, 'hourly' AS measures_param, 30 AS timeout_seconds,
           10 AS past_days, 1 AS forecast_days
    FROM city_registry
)
