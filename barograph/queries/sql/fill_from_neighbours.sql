-- uses: city_days, city_distances
WITH estimates AS (
    SELECT d.city_id, reading_date, count(*) AS donors,
           weighted_avg(mean, 1 / greatest(distance_km, 1) ^ 2) AS estimated_temperature_c
    FROM city_distances d
    JOIN city_days donor ON donor.city_id = neighbour_id
    WHERE distance_km <= 50
    GROUP BY ALL
)
SELECT * FROM estimates ANTI JOIN city_days USING (city_id, reading_date)
