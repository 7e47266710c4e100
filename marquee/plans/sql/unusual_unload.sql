-- Unloads of the week to 2025-12-31 12:00 by users other than the service user.
SELECT DISTINCT ON (query_id) query_id, user_name, role_name, start_time, execution_status, bytes_scanned, query_text
FROM query_log WHERE query_type = 'UNLOAD'
  AND start_time BETWEEN TIMESTAMP '2025-12-24 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00'
  AND user_name NOT IN ('SVC_BI_REFRESH')
ORDER BY query_id
