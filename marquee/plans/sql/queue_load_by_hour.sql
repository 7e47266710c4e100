-- Hourly mean and peak queued load per warehouse over the week before 2025-12-31 12:00.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log WHERE warehouse_name IS NOT NULL),
i AS (SELECT warehouse_name, time_bucket(INTERVAL 5 MINUTE, start_time) AS interval_start,
             sum(greatest(total_elapsed_time - compilation_time - execution_time, 0)) / 300000.0 AS queued_load
      FROM q GROUP BY 1, 2),
h AS (SELECT warehouse_name, date_trunc('hour', interval_start) AS hour, avg(queued_load) AS avg_queued_load,
             max(queued_load) AS peak_queued_load FROM i
      WHERE interval_start >= TIMESTAMP '2025-12-24 12:00:00' AND interval_start < TIMESTAMP '2025-12-31 12:00:00'
      GROUP BY 1, 2)
SELECT warehouse_name, hour, avg_queued_load, peak_queued_load FROM h
QUALIFY row_number() OVER (PARTITION BY warehouse_name ORDER BY avg_queued_load DESC, hour) <= 24
