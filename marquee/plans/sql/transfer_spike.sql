-- Days whose unloaded bytes exceed three times the user's mean over the prior week's active days.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log WHERE query_type = 'UNLOAD' AND execution_status = 'SUCCESS'),
d AS (SELECT user_name, start_time::DATE AS day, sum(bytes_scanned) AS bytes FROM q GROUP BY 1, 2),
b AS (SELECT a.user_name, a.day, a.bytes, avg(p.bytes::DOUBLE) AS baseline, count(p.day) AS n
      FROM d a LEFT JOIN d p ON a.user_name = p.user_name AND p.day BETWEEN a.day - 7 AND a.day - 1
      GROUP BY 1, 2, 3)
SELECT user_name, day, bytes, baseline, bytes / baseline AS ratio FROM b WHERE n > 0 AND bytes > 3 * baseline
