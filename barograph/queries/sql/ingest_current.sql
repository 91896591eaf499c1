-- uses: flatten_current
SELECT * EXCLUDE (request_id) FROM flatten_current
