-- uses: refresh_warehouse
SELECT reading_date,
       first(city_name ORDER BY max_temperature_c DESC, city_name) AS hottest_city,
       first(city_name ORDER BY min_temperature_c, city_name) AS coldest_city
FROM refresh_warehouse
JOIN dim_city USING (city_id)
GROUP BY ALL
