-- Date arithmetic, truncation and epoch seconds per query.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT query_id, start_time::DATE AS start_day, date_trunc('hour', start_time) AS start_hour,
       date_trunc('month', start_time)::DATE AS start_month, date_trunc('quarter', start_time)::DATE AS start_quarter,
       year(start_time)::INTEGER AS start_year, start_time + INTERVAL 15 MINUTE AS plus_15_minutes,
       (start_time::DATE + INTERVAL 1 MONTH)::DATE AS plus_1_month, (end_time::DATE - start_time::DATE)::INTEGER AS run_days,
       floor(epoch_us(start_time) / 1000000)::BIGINT AS epoch_seconds
FROM q
