-- Every entry of every good response. Those from the forecast day have a forecast_hour.
-- uses: checked_calls
WITH listed AS (
    SELECT *, [if(feed = 'live', [f], json_extract(f, '$[*]')) FOR f IN fields] AS lists
    FROM checked_calls
    WHERE reason IS NULL
), entries AS (
    SELECT * EXCLUDE (fields, lists), unnest(range(len(lists[1])))::INT AS position,
           unnest(lists[1]) AS clock, unnest(lists[2]) AS temperature, unnest(lists[3]) AS humidity,
           unnest(lists[4]) AS rain, unnest(lists[5]) AS code, unnest(lists[6]) AS wind
    FROM listed
)
SELECT feed, request_id, position, utc_offset_seconds, city_name, latitude, longitude, fetched_at,
       CASE WHEN position >= days_back::BIGINT * 24
            THEN position - days_back * 24 END AS forecast_hour,
       CASE WHEN json_type(clock) = 'VARCHAR' THEN clock ->> '$' END AS local_time,
       CASE WHEN local_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d)?'
            THEN try_cast(local_time AS TIMESTAMP) END AS reading_time,
       CASE WHEN json_type(temperature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN temperature::DOUBLE END AS temperature_2m,
       CASE WHEN json_type(humidity) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN humidity::DOUBLE END AS relative_humidity_2m,
       CASE WHEN json_type(rain) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN rain::DOUBLE END AS precipitation,
       CASE WHEN json_type(code) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(code AS INT) END AS weather_code,
       CASE WHEN json_type(wind) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN wind::DOUBLE END AS wind_speed_10m
FROM entries
WHERE position IS NOT NULL
