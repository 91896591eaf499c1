-- uses: topic_messages
SELECT time_bucket(INTERVAL 10 MINUTE, published_at, 'UTC') AS window_start, kafka_partition,
       sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
