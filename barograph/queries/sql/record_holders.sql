WITH contenders AS (
    SELECT unnest(['hottest', 'coldest', 'wettest', 'windiest', 'least_humid']) AS record_kind,
           city_name, reading_time,
           unnest([temperature_c, temperature_c, precipitation_mm, wind_speed_kmh, humidity_pct])
               AS record_value,
           unnest([-1, 1, -1, -1, 1]) AS direction
    FROM hourly_facts
    JOIN dim_city USING (city_id)
)
SELECT * EXCLUDE (direction)
FROM contenders
WHERE record_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_kind ORDER BY record_value * direction, city_name, reading_time
) = 1
