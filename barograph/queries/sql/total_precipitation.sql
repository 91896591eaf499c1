SELECT city_name, round(sum(precipitation_mm::DECIMAL(18, 6)), 2)::DOUBLE AS total_precipitation_mm
FROM hourly_facts
JOIN dim_city USING (city_id)
GROUP BY ALL
