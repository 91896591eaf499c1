-- The great-circle distance from every city to every other, by brute force.
SELECT a.city_id, b.city_id AS neighbour_id,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2
       ))) AS distance_km
FROM dim_city a
JOIN dim_city b ON a.city_id <> b.city_id
