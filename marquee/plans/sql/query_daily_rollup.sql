-- Daily usage per user and warehouse.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT start_time::DATE AS day, user_name, warehouse_name, count(*) AS queries,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed, sum(total_elapsed_time) AS elapsed_ms,
       sum(bytes_scanned) AS bytes_scanned, sum(credits_used_cloud_services) AS cloud_credits
FROM q GROUP BY ALL
