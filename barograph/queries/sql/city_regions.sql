-- uses: city_distances
WITH RECURSIVE links AS MATERIALIZED (
    FROM city_distances WHERE distance_km <= 25
), reached AS (
    SELECT city_id, city_id AS member FROM dim_city
    UNION
    SELECT reached.city_id, neighbour_id FROM reached JOIN links ON links.city_id = member
)
SELECT city_id, min(member) AS region_id, count(*) AS region_size FROM reached GROUP BY ALL
