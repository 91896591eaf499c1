-- uses: upsert_hourly_facts
SELECT city_id,
       count(*) FILTER (outcome = 'kept') AS only_stored,
       count(*) FILTER (outcome = 'inserted') AS only_rebuilt,
       count(*) FILTER (outcome = 'unchanged') AS same,
       count(*) FILTER (outcome = 'updated') AS changed,
       max(abs(merged.temperature_c - hourly_facts.temperature_c))
           FILTER (outcome <> 'kept') AS max_temperature_shift_c
FROM upsert_hourly_facts merged
LEFT JOIN hourly_facts USING (city_id, reading_time)
GROUP BY ALL
