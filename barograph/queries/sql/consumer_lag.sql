WITH heads AS (
    SELECT kafka_partition, max(kafka_offset) AS staged_offset FROM weather_raw GROUP BY ALL
), messages AS (
    SELECT DISTINCT kafka_partition, kafka_offset, published_at, id IS NOT NULL AS is_staged
    FROM weather_topic
    LEFT JOIN weather_raw USING (kafka_partition, kafka_offset)
)
SELECT kafka_partition, staged_offset, max(kafka_offset) AS end_offset,
       count(kafka_offset) FILTER (staged_offset IS NULL OR kafka_offset > staged_offset) AS pending,
       count(kafka_offset) FILTER (kafka_offset < staged_offset AND NOT is_staged) AS skipped,
       min(published_at) FILTER (staged_offset IS NULL OR kafka_offset > staged_offset)
           AS oldest_pending_at
FROM heads
FULL JOIN messages USING (kafka_partition)
GROUP BY ALL
