-- uses: valid_readings
WITH marked AS (
    SELECT *,
           temperature_c IS DISTINCT FROM lag(temperature_c)
               OVER (PARTITION BY city_name, reading_time ORDER BY recency DESC) AS opens
    FROM valid_readings
    WHERE origin = 'staging'
)
SELECT city_name, reading_time, (row_number() OVER versions)::INT AS version_no, temperature_c,
       recency - lead(recency, 1, 0) OVER versions AS copies,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       lead(recency) OVER versions IS NULL AS is_current
FROM marked
WHERE opens
WINDOW versions AS (PARTITION BY city_name, reading_time ORDER BY recency DESC)
QUALIFY count(*) OVER (PARTITION BY city_name, reading_time) > 1
