-- uses: checked_calls
SELECT feed, grouping(city_name) = 1 AS is_total, city_name,
       count(*) AS responses, count(reason) AS failed,
       sum(CASE WHEN reason IS NOT NULL THEN 0
                WHEN feed = 'live' THEN 1
                ELSE least(days_back::BIGINT * 24, json_array_length(fields[1]))
           END)::BIGINT AS published
FROM checked_calls
GROUP BY feed, ROLLUP (city_name)
