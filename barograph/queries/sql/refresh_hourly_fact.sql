-- uses: cleaned_readings
SELECT * EXCLUDE (origin) FROM cleaned_readings WHERE origin = 'staging'
