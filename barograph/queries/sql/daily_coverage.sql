WITH days AS (
    SELECT city_id, reading_time::DATE AS reading_date, count(*) AS readings,
           count(*) FILTER (reading_time <> date_trunc('hour', reading_time)) AS off_hour,
           count(DISTINCT hour(reading_time)) AS clock_hours
    FROM hourly_facts
    JOIN dim_city USING (city_id)
    GROUP BY ALL
)
SELECT reading_date, sum(readings)::BIGINT AS readings, sum(off_hour)::BIGINT AS off_hour_readings,
       count(*) AS cities, count(*) FILTER (clock_hours = 24) AS complete_cities,
       (SELECT count(*) FROM dim_city) - count(*) AS absent_cities
FROM days
GROUP BY reading_date
