-- Staging rows, with a payload that is null unless it is a JSON object.
SELECT id, kafka_partition, kafka_offset, ingested_at,
       CASE WHEN try(json_type(raw_payload)) = 'OBJECT' THEN raw_payload END AS payload
FROM weather_raw
