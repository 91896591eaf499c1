-- uses: city_hours
WITH wanted AS (
    SELECT city_id, city_name,
           unnest(range(TIMESTAMP '2026-03-11', TIMESTAMP '2026-03-21', INTERVAL 1 HOUR))
               AS hour_start
    FROM dim_city
)
SELECT city_id, city_name, count(*) AS hours_missing,
       (DATE '2026-03-21' - min(hour_start)::DATE)::INT AS days_back,
       (SELECT max(reading_time) FROM hourly_facts f WHERE f.city_id = wanted.city_id)
           AS last_reading_time
FROM wanted
ANTI JOIN city_hours USING (city_id, hour_start)
GROUP BY city_id, city_name
