-- Warehouse credits per user and month, split by each hour's execution-time overlap.
WITH w AS (SELECT DISTINCT * FROM warehouse_metering),
q AS (SELECT DISTINCT ON (query_id) * FROM query_log WHERE warehouse_name IS NOT NULL AND end_time > start_time),
o AS (SELECT q.warehouse_name, q.user_name, h AS hour,
             epoch_us(least(q.end_time, h + INTERVAL 1 HOUR)) - epoch_us(greatest(q.start_time, h)) AS ov
      FROM q, generate_series(date_trunc('hour', q.start_time), q.end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR) t(h)),
u AS (SELECT warehouse_name, hour, user_name, sum(ov) AS ov FROM o WHERE ov > 0 GROUP BY ALL),
s AS (SELECT warehouse_name, hour, user_name, ov, sum(ov) OVER (PARTITION BY warehouse_name, hour) AS tot FROM u),
x AS (SELECT w.warehouse_name, w.start_time AS hour, coalesce(s.user_name, '(idle)') AS user_name,
             CASE WHEN s.tot IS NULL THEN w.credits_used::DOUBLE ELSE w.credits_used::DOUBLE * s.ov / s.tot END AS credits
      FROM w LEFT JOIN s ON w.warehouse_name = s.warehouse_name AND w.start_time = s.hour)
SELECT warehouse_name, date_trunc('month', hour)::DATE AS month, user_name, sum(credits) AS credits FROM x GROUP BY ALL
