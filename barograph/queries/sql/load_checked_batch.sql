WITH judged AS (
    SELECT *,
           CASE WHEN local_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d)?'
                THEN try_cast(local_time AS TIMESTAMP) END AS reading_time,
           CASE WHEN fetched_at
                    SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{6})?\+00:00'
                THEN try_cast(fetched_at AS TIMESTAMPTZ) END AS fetched,
           CASE WHEN city_name IS NULL OR latitude IS NULL OR longitude IS NULL
                    OR local_time IS NULL OR temperature_2m IS NULL THEN 'null_value'
                WHEN reading_time IS NULL THEN 'bad_time'
                WHEN city_name NOT IN (SELECT city_name FROM dim_city) THEN 'unknown_city'
           END AS fault
    FROM weather_readings
)
SELECT * EXCLUDE (reading_time, fetched, fault),
       coalesce(fault, if(row_number() OVER (
           PARTITION BY fault, city_name, reading_time
           ORDER BY fetched DESC, latitude DESC, longitude DESC, fetched_at DESC, local_time DESC,
                    temperature_2m DESC, relative_humidity_2m DESC, precipitation DESC,
                    weather_code DESC, wind_speed_10m DESC
       ) = 1, 'loaded', 'duplicate')) AS outcome
FROM judged
