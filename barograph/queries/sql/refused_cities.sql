SELECT *,
       concat_ws(',',
           CASE WHEN city_name IS NULL THEN 'city_name' END,
           CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END
       ) AS null_columns
FROM city_additions
WHERE null_columns <> ''
