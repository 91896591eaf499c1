-- uses: checked_calls
SELECT feed, request_id, city_name, reason FROM checked_calls WHERE reason IS NOT NULL
