-- uses: topic_messages
WITH marked AS (
    SELECT city_name, published_at,
           published_at > INTERVAL 90 MINUTE
               + lag(published_at) OVER (PARTITION BY city_name ORDER BY published_at) AS breaks
    FROM topic_messages
    WHERE reason IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY city_name ORDER BY published_at) AS period
    FROM marked
)
SELECT city_name, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       count(*) AS messages
FROM numbered
GROUP BY city_name, period
