-- Month-to-date warehouse credits before 2025-12-20 00:00.
WITH w AS (SELECT DISTINCT * FROM warehouse_metering
           WHERE start_time >= TIMESTAMP '2025-12-01' AND start_time < TIMESTAMP '2025-12-20')
SELECT warehouse_name, sum(credits_used_compute) AS compute_credits,
       sum(credits_used_cloud_services) AS cloud_services_credits, sum(credits_used) AS total_credits,
       count(DISTINCT start_time::DATE) AS active_days
FROM w GROUP BY 1 ORDER BY total_credits DESC, warehouse_name LIMIT 25
