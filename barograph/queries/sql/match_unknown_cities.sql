-- DuckDB lower-cases letter by letter, so Unicode's rules for a final sigma and a dotted I go first.
WITH strangers AS (
    SELECT city_name, count(*) AS staged_rows, max(ingested_at) AS last_ingested_at
    FROM weather_raw
    ANTI JOIN dim_city USING (city_name)
    GROUP BY ALL
), folded AS (
    SELECT city_name, city_id,
           nfc_normalize(city_name).trim(' ').regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g')
               .replace('İ', 'i' || chr(775)).lower() AS form
    FROM (SELECT city_name, city_id FROM dim_city UNION ALL SELECT city_name, NULL FROM strangers)
)
SELECT strangers.*, count(known.city_id) AS candidates,
       CASE WHEN count(known.city_id) = 1 THEN min(known.city_id) END AS suggested_city_id
FROM strangers
JOIN folded USING (city_name)
LEFT JOIN folded known ON known.form = folded.form AND known.city_id IS NOT NULL
GROUP BY ALL
