-- uses: topic_messages
SELECT kafka_partition, delivered, inserted, delivered - inserted - rejected AS duplicates, rejected
FROM (
    SELECT kafka_partition, coalesce(sum(deliveries), 0)::BIGINT AS delivered,
           count(*) FILTER (reason IS NULL AND id IS NULL) AS inserted,
           coalesce(sum(deliveries) FILTER (reason IS NOT NULL), 0)::BIGINT AS rejected
    FROM topic_messages
    LEFT JOIN weather_raw USING (kafka_partition, kafka_offset)
    GROUP BY ROLLUP (kafka_partition)
)
