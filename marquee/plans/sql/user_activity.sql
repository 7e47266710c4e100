-- The service user's queries of the ten minutes to 2025-12-31 12:00.
SELECT DISTINCT ON (query_id) query_id, query_text, query_type, warehouse_name, execution_status, start_time, total_elapsed_time
FROM query_log WHERE user_name = 'SVC_BI_REFRESH'
  AND start_time BETWEEN TIMESTAMP '2025-12-31 11:50:00' AND TIMESTAMP '2025-12-31 12:00:00'
ORDER BY query_id
