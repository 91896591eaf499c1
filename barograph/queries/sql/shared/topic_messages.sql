-- One row per message of the topic, with the reason why it can't be staged, if any.
WITH decoded AS (
    SELECT kafka_partition, kafka_offset, published_at, msg_value, count(*) AS deliveries,
           try(decode(msg_value)) AS value_text
    FROM weather_topic
    GROUP BY ALL
), parsed AS (
    SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS payload
    FROM decoded
)
SELECT *,
       CASE WHEN json_type(payload, '$.city_name') = 'VARCHAR'
            THEN payload ->> '$.city_name' END AS city_name,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN value_text IS NULL THEN 'bad_utf8'
            WHEN payload IS NULL THEN 'bad_json'
            WHEN city_name IS NULL THEN 'no_city' END AS reason
FROM parsed
