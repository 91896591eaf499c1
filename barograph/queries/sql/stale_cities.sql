SELECT city_id, city_name, max(ingested_at) AS last_ingested_at,
       ((SELECT epoch_us(max(ingested_at)) FROM weather_raw) - epoch_us(max(ingested_at)))
           // 3600000000 AS hours_silent
FROM dim_city
LEFT JOIN weather_raw USING (city_name)
GROUP BY city_id, city_name
HAVING last_ingested_at IS NULL
    OR last_ingested_at <= (SELECT max(ingested_at) FROM weather_raw) - INTERVAL 2 HOUR
