-- uses: city_distances
SELECT city_id,
       (row_number() OVER (PARTITION BY city_id ORDER BY round(distance_km, 9), neighbour_id))::INT
           AS place,
       neighbour_id, distance_km
FROM city_distances
QUALIFY place <= 3
