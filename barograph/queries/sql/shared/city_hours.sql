-- The clock hours in which each city has a reading.
SELECT DISTINCT city_id, date_trunc('hour', reading_time) AS hour_start FROM hourly_facts
