-- uses: checked_calls
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS utc_hour, count(*) AS calls,
       count(*) FILTER (reason = 'no_response') AS timeouts,
       count(*) FILTER (reason = 'http_error') AS http_errors,
       count(*) FILTER (reason IN ('bad_json', 'missing_field', 'bad_array')) AS bad_bodies,
       count(DISTINCT city_name) AS cities,
       cities - count(DISTINCT city_name) FILTER (reason IS NULL) AS missed_cities
FROM checked_calls
WHERE reason IS NULL OR reason NOT IN ('unknown_city', 'bad_days_back')
GROUP BY feed, utc_hour
