SELECT reading_time::DATE AS reading_date,
       first(city_name ORDER BY temperature_c DESC, city_name) AS hottest_city,
       first(city_name ORDER BY temperature_c, city_name) AS coldest_city
FROM hourly_facts
JOIN dim_city USING (city_id)
GROUP BY ALL
