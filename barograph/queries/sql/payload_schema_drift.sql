-- uses: staged_messages
WITH expecting AS (
    SELECT *,
           ['city_name', 'latitude', 'longitude', 'fetched_at', 'time', 'temperature_2m',
            'relative_humidity_2m', 'precipitation', 'weather_code', 'wind_speed_10m'] AS expected
    FROM staged_messages
), fields AS (
    SELECT *, unnest(list_distinct(list_concat(json_keys(payload), expected))) AS field_name
    FROM expecting
)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date, field_name,
       CASE json_type(payload, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE'
               THEN if((payload ->> ('/' || field_name)) SIMILAR TO '-?\d+', 'integer', 'decimal')
           ELSE coalesce(lower(json_type(payload, '/' || field_name)), 'missing') END AS json_type,
       list_contains(expected, field_name) AS is_expected, count(*) AS payloads
FROM fields
GROUP BY ALL
