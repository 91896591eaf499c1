SELECT DISTINCT kafka_partition, kafka_offset, published_at, id AS staging_id, ingested_at,
       CASE WHEN id IS NULL THEN 'not_staged'
            WHEN ingested_at > published_at + INTERVAL 15 MINUTE THEN 'late'
            ELSE 'on_time' END AS outcome
FROM weather_topic
LEFT JOIN weather_raw USING (kafka_partition, kafka_offset)
