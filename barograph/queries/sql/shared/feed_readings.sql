-- Published readings with a time and a temperature. Recency 1 is the latest copy in its feed.
-- uses: call_entries
SELECT *,
       row_number() OVER (
           PARTITION BY feed, city_name, reading_time
           ORDER BY fetched_at DESC, request_id DESC, position DESC
       ) AS recency
FROM call_entries
WHERE forecast_hour IS NULL AND reading_time IS NOT NULL AND temperature_2m IS NOT NULL
