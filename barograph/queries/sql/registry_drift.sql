SELECT city_name,
       CASE WHEN d.city_name IS NULL THEN 'not_in_dimension'
            WHEN r.city_name IS NULL THEN 'not_in_registry'
            ELSE 'moved' END AS drift,
       city_id, d.latitude AS dim_latitude, d.longitude AS dim_longitude,
       r.latitude AS registry_latitude, r.longitude AS registry_longitude
FROM dim_city d
FULL JOIN city_registry r USING (city_name)
WHERE d.latitude IS DISTINCT FROM r.latitude OR d.longitude IS DISTINCT FROM r.longitude
