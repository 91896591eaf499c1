-- uses: refresh_warehouse
SELECT *,
       EXISTS (
           FROM valid_readings r
           JOIN dim_city c USING (city_name)
           WHERE r.ingested_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
             AND c.city_id = day.city_id AND r.reading_time::DATE = day.reading_date
       ) AS touched
FROM refresh_warehouse AS day
