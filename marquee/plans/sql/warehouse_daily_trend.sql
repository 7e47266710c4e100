-- Daily warehouse credits of the 30 days before 2025-12-20 00:00.
WITH w AS (SELECT DISTINCT * FROM warehouse_metering
           WHERE start_time >= TIMESTAMP '2025-11-20' AND start_time < TIMESTAMP '2025-12-20')
SELECT start_time::DATE AS usage_date, warehouse_name, sum(credits_used_compute) AS compute_credits,
       sum(credits_used) AS total_credits
FROM w GROUP BY 1, 2 ORDER BY usage_date DESC, total_credits DESC, warehouse_name
