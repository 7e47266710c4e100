-- The 10,000 oldest queries after the cursor (2025-12-01 00:00:00, '').
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log
           WHERE start_time > TIMESTAMP '2025-12-01' OR (start_time = TIMESTAMP '2025-12-01' AND query_id > ''))
SELECT query_id, query_text, database_name, schema_name, query_type, user_name, role_name, warehouse_name, execution_status,
       error_message, start_time, end_time, total_elapsed_time, bytes_scanned, rows_produced, partitions_scanned, partitions_total
FROM q ORDER BY start_time, query_id LIMIT 10000
