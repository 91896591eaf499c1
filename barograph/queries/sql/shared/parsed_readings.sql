-- The typed reading in each payload of staging and of the topic.
-- uses: staged_messages, topic_messages
WITH fields AS (
    SELECT *, payload ->> '$.time' AS time_text, payload ->> '$.fetched_at' AS fetched_text,
           payload -> '$.city_name' AS city, payload -> '$.temperature_2m' AS temperature,
           payload -> '$.relative_humidity_2m' AS humidity, payload -> '$.precipitation' AS rain,
           payload -> '$.weather_code' AS code, payload -> '$.wind_speed_10m' AS wind
    FROM (
        SELECT 'staging' AS origin, * FROM staged_messages
        UNION ALL BY NAME
        SELECT 'topic' AS origin, kafka_partition, kafka_offset, payload FROM topic_messages
    )
)
SELECT origin, id, kafka_partition, kafka_offset, ingested_at,
       CASE WHEN json_type(city) = 'VARCHAR' THEN city ->> '$' END AS city_name,
       CASE WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d)?'
            THEN try_cast(time_text AS TIMESTAMP) END AS reading_time,
       CASE WHEN fetched_text SIMILAR TO
                 '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{6})?\+00:00'
            THEN try_cast(fetched_text AS TIMESTAMPTZ) END AS fetched_at,
       CASE WHEN json_type(temperature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN temperature::DOUBLE END AS temperature_c,
       CASE WHEN json_type(humidity) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN humidity::DOUBLE END AS humidity_pct,
       CASE WHEN json_type(rain) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN rain::DOUBLE END AS precipitation_mm,
       CASE WHEN json_type(wind) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN wind::DOUBLE END AS wind_speed_kmh,
       CASE WHEN json_type(code) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(code AS INT) END AS weather_code
FROM fields
