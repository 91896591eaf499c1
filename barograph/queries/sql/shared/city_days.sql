-- The hourly history by city and local date.
SELECT city_id, reading_time::DATE AS reading_date,
       min(temperature_c) AS low, max(temperature_c) AS high, avg(temperature_c) AS mean,
       sum(precipitation_mm) AS rain, bool_or(precipitation_mm > 0) AS is_wet
FROM hourly_facts
GROUP BY ALL
