-- Systems are flooded from each cell that has no earlier link; the earliest such seed names one.
-- uses: city_distances
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start, city_id) AS cell
    FROM (
        SELECT city_id, date_trunc('hour', reading_time) AS hour_start, sum(precipitation_mm) AS rain
        FROM hourly_facts
        JOIN dim_city USING (city_id)
        WHERE precipitation_mm > 0
        GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS linked
    FROM (SELECT *, hour_start + to_hours(unnest([-1, 1])) AS adjacent FROM cells) a
    JOIN cells b ON b.city_id = a.city_id AND b.hour_start = adjacent
    UNION ALL
    SELECT a.cell, b.cell
    FROM cells a
    JOIN city_distances d ON d.city_id = a.city_id AND distance_km <= 25
    JOIN cells b ON b.city_id = neighbour_id AND b.hour_start = a.hour_start
), flooded AS (
    SELECT cell, cell AS seed FROM cells ANTI JOIN (FROM links WHERE linked < cell) USING (cell)
    UNION
    SELECT linked, seed FROM flooded JOIN links USING (cell)
)
SELECT min(hour_start) AS first_hour, arg_min(city_id, cell) AS first_city_id,
       max(hour_start) AS last_hour, count(DISTINCT city_id) AS cities, count(*) AS city_hours,
       sum(rain) AS total_precipitation_mm
FROM cells
JOIN (SELECT cell, min(seed) AS seed FROM flooded GROUP BY cell) USING (cell)
GROUP BY seed
