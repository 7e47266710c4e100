-- Queries, users and last access per base object over the 30 days to 2025-12-31 12:00.
WITH a AS (SELECT DISTINCT ON (query_id) * FROM access_history
           WHERE query_start_time BETWEEN TIMESTAMP '2025-12-01 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00'),
o AS (SELECT DISTINCT query_id, user_name, query_start_time, unnest(base_objects_accessed).object_name AS object_name FROM a)
SELECT object_name, count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users, max(query_start_time) AS last_access
FROM o GROUP BY object_name
