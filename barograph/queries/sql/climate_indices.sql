-- uses: city_days
SELECT city_id, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS days,
       count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
       count(*) FILTER (high > 25) AS summer_days, count(*) FILTER (low > 20) AS tropical_nights,
       count(*) FILTER (round(rain, 6) >= 10) AS heavy_rain_days,
       max(round(rain, 6)) AS max_daily_precipitation_mm,
       sum(greatest(18 - (low + high) / 2, 0)) AS heating_degree_days,
       sum(greatest((low + high) / 2 - 18, 0)) AS cooling_degree_days
FROM city_days
GROUP BY ALL
