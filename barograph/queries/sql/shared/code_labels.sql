-- The category of every WMO code that has one.
SELECT unnest(generate_series(low, high)) AS weather_code, label
FROM (VALUES
    (0, 0, 'Clear'),
    (1, 3, 'Partly cloudy / Overcast'),
    (45, 45, 'Fog'),
    (48, 48, 'Fog'),
    (51, 67, 'Drizzle / Rain'),
    (71, 77, 'Snow'),
    (80, 82, 'Rain showers'),
    (95, 99, 'Thunderstorm')
) AS ranges(low, high, label)
