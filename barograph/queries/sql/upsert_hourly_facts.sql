-- uses: refresh_hourly_fact
SELECT fresh.*,
       CASE WHEN kept.city_id IS NULL THEN 'inserted'
            WHEN fresh IS NOT DISTINCT FROM kept THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM refresh_hourly_fact fresh
LEFT JOIN hourly_facts kept USING (city_id, reading_time)
UNION ALL
SELECT *, 'kept' FROM hourly_facts ANTI JOIN refresh_hourly_fact USING (city_id, reading_time)
