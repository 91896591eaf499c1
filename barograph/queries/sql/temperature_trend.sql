-- uses: city_days
SELECT city_id, count(*) AS days,
       CASE WHEN count(*) > 1 THEN regr_slope(mean, x) END AS slope_c_per_day,
       CASE WHEN count(*) > 1 THEN regr_intercept(mean, x) END AS intercept_c
FROM (SELECT *, reading_date - min(reading_date) OVER (PARTITION BY city_id) AS x FROM city_days)
GROUP BY ALL
