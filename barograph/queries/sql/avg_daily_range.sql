-- uses: city_days
SELECT city_name,
       round(sum(high::DECIMAL(18, 6) - low::DECIMAL(18, 6)) * 100 / count(*)) / 100
           AS avg_daily_range_c
FROM city_days
JOIN dim_city USING (city_id)
GROUP BY ALL
