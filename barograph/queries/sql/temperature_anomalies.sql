-- uses: city_days
SELECT d.city_id, d.reading_date, d.mean AS avg_temperature_c, count(b.mean)::INT AS baseline_days,
       avg(b.mean) AS baseline_c, d.mean - avg(b.mean) AS anomaly_c
FROM city_days d
LEFT JOIN city_days b ON b.city_id = d.city_id AND d.reading_date - b.reading_date BETWEEN 1 AND 7
GROUP BY d.city_id, d.reading_date, d.mean
