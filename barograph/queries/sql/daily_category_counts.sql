WITH counts AS (
    SELECT city_id, reading_time::DATE AS reading_date, weather_category, count(*) AS readings
    FROM hourly_facts
    GROUP BY ALL
)
SELECT *, readings / sum(readings) OVER city_day AS share,
       row_number() OVER (city_day ORDER BY readings DESC, weather_category) = 1 AS is_dominant
FROM counts
WINDOW city_day AS (PARTITION BY city_id, reading_date)
