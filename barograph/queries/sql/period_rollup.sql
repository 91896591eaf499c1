SELECT CASE grouping(city_id, month_start)
           WHEN 0 THEN 'city_month' WHEN 1 THEN 'city' WHEN 2 THEN 'month' ELSE 'all' END AS grain,
       city_id, month_start, count(*) AS readings,
       count(DISTINCT (city_id, reading_time::DATE)) AS city_days,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS avg_temperature_c, sum(precipitation_mm) AS total_precipitation_mm,
       avg(humidity_pct) AS avg_humidity_pct
FROM (SELECT *, date_trunc('month', reading_time)::DATE AS month_start FROM hourly_facts)
GROUP BY CUBE (city_id, month_start)
HAVING count(*) > 0
