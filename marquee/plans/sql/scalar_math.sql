-- Rounding, ceiling, floor, modulo and greatest per fact.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance)
SELECT perf_id, round(spend, -3)::DECIMAL(14,0) AS spend_thousands, ceil(revenue)::BIGINT AS revenue_ceil,
       floor(revenue)::BIGINT AS revenue_floor, impressions % 7 AS impressions_mod_7,
       greatest(spend, revenue)::DECIMAL(14,2) AS larger_amount, round((revenue - spend) / 3, 2)::DECIMAL(16,2) AS margin_third
FROM f
