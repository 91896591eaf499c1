-- uses: adjacent_readings
SELECT city_id, reading_time, 'temperature_range' AS problem, temperature_c AS bad_value
FROM hourly_facts WHERE temperature_c NOT BETWEEN -90 AND 60
UNION ALL
SELECT city_id, reading_time, 'humidity_range', humidity_pct
FROM hourly_facts WHERE humidity_pct NOT BETWEEN 0 AND 100
UNION ALL
SELECT city_id, reading_time, 'precipitation_range', precipitation_mm
FROM hourly_facts WHERE precipitation_mm NOT BETWEEN 0 AND 400
UNION ALL
SELECT city_id, reading_time, 'wind_range', wind_speed_kmh
FROM hourly_facts WHERE wind_speed_kmh NOT BETWEEN 0 AND 410
UNION ALL
SELECT city_id, reading_time, 'temperature_spike', temperature_c
FROM adjacent_readings
WHERE previous_time >= reading_time - INTERVAL 1 HOUR AND next_time <= reading_time + INTERVAL 1 HOUR
  AND (round(temperature_c - previous_c, 6) > 8 AND round(temperature_c - next_c, 6) > 8
       OR round(temperature_c - previous_c, 6) < -8 AND round(temperature_c - next_c, 6) < -8)
