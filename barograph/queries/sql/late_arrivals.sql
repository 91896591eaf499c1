-- uses: valid_readings
WITH arrivals AS (
    SELECT city_name,
           date_diff('second', reading_time,
               max(reading_time) OVER (PARTITION BY city_name ORDER BY ingested_at, id)) AS lateness
    FROM valid_readings
    WHERE origin = 'staging'
)
SELECT city_name, count(*) AS readings, count(*) FILTER (lateness > 0) AS late_readings,
       count(*) FILTER (lateness > 86400) AS over_one_day, max(lateness) AS max_late_seconds
FROM arrivals
GROUP BY ALL
