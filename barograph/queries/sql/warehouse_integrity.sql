SELECT unnest(['weather_raw', 'weather_raw_offsets']) AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM weather_raw WHERE COLUMNS(*) IS NOT NULL)
           AS rows_with_nulls,
       count(*) - unnest([count(DISTINCT id), count(DISTINCT (kafka_partition, kafka_offset))])
           AS duplicate_rows,
       0::BIGINT AS orphan_rows
FROM weather_raw
UNION ALL
SELECT unnest(['dim_city', 'dim_city_names']), count(*),
       count(*) - (SELECT count(*) FROM dim_city WHERE COLUMNS(*) IS NOT NULL),
       count(*) - unnest([count(DISTINCT city_id), count(DISTINCT city_name)]), 0
FROM dim_city
UNION ALL
SELECT 'hourly_facts', count(*),
       count(*) - (
           SELECT count(*) FROM hourly_facts WHERE COLUMNS(* EXCLUDE (humidity_pct)) IS NOT NULL
       ),
       count(*) - count(DISTINCT (city_id, reading_time)),
       count(*) FILTER (city_id NOT IN (SELECT city_id FROM dim_city))
FROM hourly_facts
