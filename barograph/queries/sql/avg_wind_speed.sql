SELECT city_name,
       round(sum(wind_speed_kmh::DECIMAL(18, 6)) * 100 / count(*)) / 100 AS avg_wind_speed_kmh
FROM hourly_facts
JOIN dim_city USING (city_id)
GROUP BY ALL
