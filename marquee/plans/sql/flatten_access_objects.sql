-- One row per directly accessed object and column.
WITH a AS (SELECT DISTINCT ON (query_id) * FROM access_history),
o AS (SELECT query_id, query_start_time, user_name, unnest(direct_objects_accessed) AS o FROM a)
SELECT DISTINCT query_id, query_start_time, user_name, o.object_name AS object_name,
       unnest(CASE WHEN len(o.columns) > 0 THEN o.columns ELSE [NULL::VARCHAR] END) AS column_name
FROM o
