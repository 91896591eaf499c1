SELECT city_id, window_start, count(*) AS readings,
       round(sum(precipitation_mm), 6) AS total_precipitation_mm,
       max(precipitation_mm) AS peak_precipitation_mm
FROM (
    SELECT *, date_trunc('hour', reading_time) - to_hours(unnest(range(6))) AS window_start
    FROM hourly_facts
)
GROUP BY ALL
HAVING total_precipitation_mm >= 20
