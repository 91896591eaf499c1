-- uses: checked_calls, request_table
WITH judged AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE - DATE '1970-01-01' AS day,
           day - days_back AS first_day,
           max(day) OVER (PARTITION BY feed, city_name) AS last_day,
           reason IS NULL
               OR (reason = 'http_error' AND http_status <> 429 AND http_status < 500) AS is_final
    FROM checked_calls
    WHERE reason IS DISTINCT FROM 'bad_days_back'
), still_open AS (
    SELECT feed, city_name, max(last_day - first_day) AS days
    FROM judged AS failed
    WHERE NOT is_final AND NOT EXISTS (
        FROM judged AS later
        WHERE later.is_final AND later.feed = failed.feed AND later.city_name = failed.city_name
          AND (later.fetched_at, later.request_id) >= (failed.fetched_at, failed.request_id)
          AND (failed.feed = 'live' OR later.first_day <= failed.first_day)
    )
    GROUP BY ALL
)
SELECT request_table.* REPLACE (if(days > 2147483647, 2147483647, days)::INT AS past_days)
FROM request_table
JOIN still_open USING (city_name, feed)
