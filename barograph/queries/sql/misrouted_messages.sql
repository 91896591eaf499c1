-- uses: topic_messages
SELECT city_name, count(*) AS messages,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(nullif(city_name, ''))) AS wrong_keys,
       count(DISTINCT kafka_partition) AS partitions
FROM topic_messages
JOIN (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM weather_topic)
    USING (kafka_partition, kafka_offset)
WHERE reason IS NULL
GROUP BY city_name
HAVING wrong_keys > 0 OR partitions > 1
