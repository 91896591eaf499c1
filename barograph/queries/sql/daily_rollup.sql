-- uses: rolled_up_days
SELECT * EXCLUDE (origin) FROM rolled_up_days WHERE origin = 'history'
