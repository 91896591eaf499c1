-- The responses of both feeds, with the first reason why each failed, if any.
WITH parsed AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document
    FROM (
        SELECT 'live' AS feed, * FROM current_responses
        UNION ALL BY NAME
        SELECT 'history' AS feed, * REPLACE (coalesce(days_back, 10) AS days_back)
        FROM history_responses
    )
), opened AS (
    SELECT *,
           json_extract(
               json_extract(document, if(feed = 'live', '$.current', '$.hourly')),
               ['$.time', '$.temperature_2m', '$.relative_humidity_2m', '$.precipitation',
                '$.weather_code', '$.wind_speed_10m']
           ) AS fields,
           document -> '$.utc_offset_seconds' AS zone
    FROM parsed
)
SELECT feed, request_id, city_name, days_back, fetched_at, latitude, longitude, http_status, fields,
       CASE WHEN json_type(zone) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(zone AS INT) END AS utc_offset_seconds,
       CASE WHEN latitude IS NULL THEN 'unknown_city'
            WHEN days_back < 0 THEN 'bad_days_back'
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN coalesce(list_count(fields), 0) < 6 THEN 'missing_field'
            WHEN feed = 'history' AND list_bool_or([
                json_type(f) <> 'ARRAY' OR json_array_length(f) < json_array_length(fields[1])
                FOR f IN fields
            ]) THEN 'bad_array' END AS reason
FROM opened
LEFT JOIN city_registry USING (city_name)
