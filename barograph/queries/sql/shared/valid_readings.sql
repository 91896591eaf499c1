-- Readings with a city, a time and a temperature. Recency 1 is the latest copy.
-- uses: parsed_readings
SELECT *, row_number() OVER copies AS recency, first_value(id) OVER copies AS latest_id
FROM parsed_readings
WHERE city_name IS NOT NULL AND reading_time IS NOT NULL AND temperature_c IS NOT NULL
WINDOW copies AS (
    PARTITION BY origin, city_name, reading_time
    ORDER BY fetched_at DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
)
