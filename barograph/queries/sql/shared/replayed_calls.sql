-- The answer with which each request ends when its first three attempts are played back.
-- uses: request_table
WITH played AS (
    SELECT feed, city_name, tried AS attempts,
           CASE WHEN elapsed_ms <= timeout_seconds * 1000 THEN http_status END AS status,
           CASE WHEN status IS NOT NULL THEN body END AS answer
    FROM (SELECT *, unnest([1, 2, 3]) AS tried FROM request_table) AS asked
    LEFT JOIN service_recordings AS recorded
      ON attempt = tried AND asked.latitude = recorded.latitude
     AND asked.longitude = recorded.longitude AND asked.measures_param = recorded.measures_param
     AND asked.past_days IS NOT DISTINCT FROM recorded.past_days
    QUALIFY row_number() OVER (PARTITION BY feed, city_name, tried ORDER BY recording_id DESC) = 1
)
FROM played
WHERE attempts = 3 OR (status <> 429 AND status < 500)
QUALIFY attempts = min(attempts) OVER (PARTITION BY feed, city_name)
