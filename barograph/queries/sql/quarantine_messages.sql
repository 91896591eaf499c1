-- uses: topic_messages
SELECT kafka_partition, kafka_offset, reason, deliveries, hex(msg_value) AS value_hex
FROM topic_messages
WHERE reason IS NOT NULL
