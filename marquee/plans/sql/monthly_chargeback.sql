-- Warehouse, assistant and model credits per user and month.
WITH w AS (SELECT DISTINCT * FROM warehouse_metering),
q AS (SELECT DISTINCT ON (query_id) * FROM query_log WHERE warehouse_name IS NOT NULL AND end_time > start_time),
o AS (SELECT q.warehouse_name, q.user_name, h AS hour,
             epoch_us(least(q.end_time, h + INTERVAL 1 HOUR)) - epoch_us(greatest(q.start_time, h)) AS ov
      FROM q, generate_series(date_trunc('hour', q.start_time), q.end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR) t(h)),
u AS (SELECT warehouse_name, hour, user_name, sum(ov) AS ov FROM o WHERE ov > 0 GROUP BY ALL),
s AS (SELECT warehouse_name, hour, user_name, ov, sum(ov) OVER (PARTITION BY warehouse_name, hour) AS tot FROM u),
x AS (SELECT w.warehouse_name, w.start_time AS hour, coalesce(s.user_name, '(idle)') AS user_name,
             CASE WHEN s.tot IS NULL THEN w.credits_used::DOUBLE ELSE w.credits_used::DOUBLE * s.ov / s.tot END AS credits
      FROM w LEFT JOIN s ON w.warehouse_name = s.warehouse_name AND w.start_time = s.hour),
a AS (SELECT DISTINCT ON (request_id) * FROM ai_usage),
p(model_name, i, o) AS (VALUES ('chat-small', 0.5, 2.5), ('chat-standard', 1.5, 7.5), ('chat-large', 2.5, 12.5)),
k AS (SELECT usage_time, user_name, i, o, coalesce((tokens_granular->>'$.input')::BIGINT, 0) AS ti,
             coalesce((tokens_granular->>'$.output')::BIGINT, 0) AS tt, coalesce((tokens_granular->>'$.cache_read_input')::BIGINT, 0) AS tc
      FROM a LEFT JOIN p USING (model_name) WHERE surface = 'API'),
z AS (SELECT date_trunc('month', hour)::DATE AS month, user_name, credits AS w, 0.0 AS s, 0.0 AS m FROM x
      UNION ALL SELECT date_trunc('month', usage_time)::DATE, user_name, 0, token_credits, 0 FROM a WHERE surface <> 'API'
      UNION ALL SELECT date_trunc('month', usage_time)::DATE, user_name, 0, 0,
                       coalesce((ti * i + tt * o + tc * i * CASE WHEN tc >= 1024 THEN 0.1 ELSE 1 END) / 1e6, 0) FROM k)
SELECT month, user_name, sum(w) AS warehouse_credits, sum(s) AS assistant_credits, sum(m) AS model_credits FROM z GROUP BY ALL
