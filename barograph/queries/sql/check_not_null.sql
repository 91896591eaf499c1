SELECT city_name, fetched_at, local_time,
       concat_ws(',',
           CASE WHEN city_name IS NULL THEN 'city_name' END,
           CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END,
           CASE WHEN local_time IS NULL THEN 'local_time' END,
           CASE WHEN temperature_2m IS NULL THEN 'temperature_2m' END
       ) AS null_columns
FROM weather_readings
WHERE null_columns <> ''
