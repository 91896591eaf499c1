-- uses: merge_feeds
WITH days AS (
    SELECT city_name, count(*) AS readings,
           max(temperature_2m::DECIMAL(18, 6)) - min(temperature_2m::DECIMAL(18, 6)) AS spread,
           sum(coalesce(precipitation, 0)::DECIMAL(18, 6)) AS rain,
           sum(coalesce(wind_speed_10m, 0)::DECIMAL(18, 6)) AS wind
    FROM merge_feeds
    JOIN dim_city USING (city_name)
    GROUP BY city_name, reading_time::DATE
)
SELECT city_name, sum(readings)::BIGINT AS readings, count(*) AS days,
       round(sum(spread) * 100 / count(*)) / 100 AS avg_daily_range_c,
       round(sum(rain), 2)::DOUBLE AS total_precipitation_mm,
       round(sum(wind) * 100 / sum(readings)) / 100 AS avg_wind_speed_kmh
FROM days
GROUP BY ALL
