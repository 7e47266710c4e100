-- The 5,000 oldest access rows after the cursor (2025-12-01 00:00:00, '').
WITH a AS (SELECT DISTINCT ON (query_id) * FROM access_history
           WHERE query_start_time > TIMESTAMP '2025-12-01' OR (query_start_time = TIMESTAMP '2025-12-01' AND query_id > ''))
SELECT query_id, query_start_time, user_name, direct_objects_accessed, base_objects_accessed, objects_modified
FROM a ORDER BY query_start_time, query_id LIMIT 5000
