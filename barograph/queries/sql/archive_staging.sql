SELECT if(ingested_at < TIMESTAMPTZ '2026-03-30 00:00:00+00', 'archive', 'staging') AS store,
       (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(strlen(raw_payload))::BIGINT AS payload_bytes
FROM weather_raw
GROUP BY ALL
