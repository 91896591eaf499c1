WITH gaps AS (
    SELECT kafka_partition,
           lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1
               AS first_missing,
           kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing
    FROM weather_raw
    QUALIFY missing > 0
)
SELECT gaps.*, count(DISTINCT t.kafka_offset) AS still_in_topic
FROM gaps
LEFT JOIN weather_topic t
  ON t.kafka_partition = gaps.kafka_partition
 AND t.kafka_offset BETWEEN first_missing AND last_missing
GROUP BY ALL
