-- Reads of sensitive columns of base objects.
WITH a AS (SELECT DISTINCT ON (query_id) * FROM access_history),
o AS (SELECT query_id, query_start_time, user_name, unnest(base_objects_accessed) AS o FROM a),
c AS (SELECT query_id, query_start_time, user_name, o.object_name AS object_name, unnest(o.columns) AS column_name FROM o)
SELECT DISTINCT * FROM c WHERE column_name IN ('EMAIL', 'PHONE', 'SSN', 'CARD_NUMBER', 'BIRTH_DATE', 'HOME_ADDRESS')
