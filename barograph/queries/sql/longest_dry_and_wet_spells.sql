-- uses: city_days
WITH numbered AS (
    SELECT *, if(is_wet, 'wet', 'dry') AS kind,
           reading_date - (rank() OVER (PARTITION BY city_id, is_wet ORDER BY reading_date))::INT
               AS spell
    FROM city_days
)
SELECT city_id, kind, min(reading_date) AS first_date, max(reading_date) AS last_date,
       count(*)::INT AS days, sum(rain) AS total_precipitation_mm
FROM numbered
GROUP BY city_id, kind, spell
QUALIFY row_number() OVER (PARTITION BY city_id, kind ORDER BY days DESC, first_date) = 1
