-- uses: city_days
WITH scores AS (
    SELECT reading_date, city_name, unnest(['hottest', 'coldest', 'wettest']) AS ranking,
           round(unnest([high, low, rain]), 6) AS score
    FROM city_days
    JOIN dim_city USING (city_id)
)
SELECT reading_date, ranking,
       (row_number() OVER (
           PARTITION BY reading_date, ranking
           ORDER BY if(ranking = 'coldest', score, -score), city_name
       ))::INT AS place,
       city_name, score
FROM scores
QUALIFY place <= 10
