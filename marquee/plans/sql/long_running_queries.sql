-- Successful queries above ten minutes since 2025-12-24, before 2025-12-31 12:00.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log
           WHERE start_time >= TIMESTAMP '2025-12-24' AND start_time < TIMESTAMP '2025-12-31 12:00:00'
             AND total_elapsed_time > 600000 AND execution_status = 'SUCCESS')
SELECT query_id, user_name, warehouse_name, warehouse_size, query_type,
       round(total_elapsed_time / 1000.0)::BIGINT AS elapsed_seconds, round(compilation_time / 1000.0)::BIGINT AS compile_seconds,
       round(execution_time / 1000.0)::BIGINT AS execute_seconds, partitions_scanned, partitions_total,
       left(query_text, 200) AS query_preview
FROM q ORDER BY total_elapsed_time DESC, query_id LIMIT 25
