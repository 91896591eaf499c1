-- uses: city_distances
SELECT a.city_id, a.reading_time, a.temperature_c, count(*) AS neighbours,
       median(b.temperature_c) AS median_c,
       round(a.temperature_c - median(b.temperature_c), 6) AS deviation_c
FROM hourly_facts a
JOIN city_distances d ON d.city_id = a.city_id AND distance_km <= 50
JOIN hourly_facts b ON b.city_id = neighbour_id AND b.reading_time = a.reading_time
GROUP BY 1, 2, 3
HAVING neighbours >= 2 AND abs(deviation_c) > 5
