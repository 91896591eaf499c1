-- uses: unnest_history
SELECT * EXCLUDE (request_id, position) FROM unnest_history
