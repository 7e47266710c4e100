-- The 100 newest accesses to MARKETING.CORE.CONTACTS since 2025-12-01.
WITH a AS (SELECT DISTINCT ON (query_id) * FROM access_history WHERE query_start_time >= TIMESTAMP '2025-12-01')
SELECT query_id, query_start_time, user_name FROM a
WHERE len(list_filter(base_objects_accessed, lambda o: o.object_name = 'MARKETING.CORE.CONTACTS')) > 0
ORDER BY query_start_time DESC, query_id LIMIT 100
