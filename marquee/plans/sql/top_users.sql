-- Users and warehouses by cloud-service credits, December 2025 before the 31st 12:00.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log
           WHERE start_time >= TIMESTAMP '2025-12-01' AND start_time < TIMESTAMP '2025-12-31 12:00:00'
             AND execution_status = 'SUCCESS' AND warehouse_name IS NOT NULL)
SELECT user_name, warehouse_name, count(*) AS query_count,
       round(sum(total_elapsed_time) / 1000.0, 0) AS total_elapsed_sec,
       round(sum(total_elapsed_time) / 1000.0 / 3600, 2) AS total_hours,
       sum(credits_used_cloud_services) AS cloud_credits, avg(total_elapsed_time / 1000.0) AS avg_elapsed_sec
FROM q GROUP BY 1, 2 ORDER BY cloud_credits DESC, user_name, warehouse_name LIMIT 30
