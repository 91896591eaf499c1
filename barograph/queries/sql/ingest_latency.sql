-- uses: parsed_readings
WITH hours AS (
    SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS load_hour,
           count(*) AS staged, count(fetched_at) AS timed,
           list_sort(list(epoch_us(ingested_at) - epoch_us(fetched_at)), 'ASC', 'NULLS LAST')
               AS latencies
    FROM parsed_readings
    WHERE origin = 'staging'
    GROUP BY ALL
)
SELECT load_hour, staged, timed, latencies[(timed * 50 + 99) // 100] AS p50_micros,
       latencies[(timed * 95 + 99) // 100] AS p95_micros, latencies[timed] AS max_micros
FROM hours
