SELECT city_id, hour(reading_time)::INT AS hour_of_day, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, stddev_samp(temperature_c) AS stddev_temperature_c,
       avg(humidity_pct) AS avg_humidity_pct, avg((precipitation_mm > 0)::INT) AS wet_share
FROM hourly_facts
GROUP BY ALL
