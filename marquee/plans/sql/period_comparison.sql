-- December 2025 to the 20th against all of November, per channel.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance
           WHERE perf_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-20'),
g AS (
  SELECT c.channel_name,
         coalesce(sum(spend) FILTER (WHERE perf_date >= DATE '2025-12-01'), 0) AS cur_spend,
         coalesce(sum(spend) FILTER (WHERE perf_date < DATE '2025-12-01'), 0) AS prev_spend,
         coalesce(sum(revenue) FILTER (WHERE perf_date >= DATE '2025-12-01'), 0) AS cur_revenue,
         coalesce(sum(revenue) FILTER (WHERE perf_date < DATE '2025-12-01'), 0) AS prev_revenue
  FROM f JOIN media_channel c ON f.channel_id = c.channel_id GROUP BY c.channel_name)
SELECT channel_name, cur_spend, prev_spend, cur_revenue, prev_revenue, cur_spend - prev_spend AS spend_change,
       round((cur_spend - prev_spend)::DOUBLE * 100 / nullif(prev_spend, 0), 1) AS spend_pct_change,
       round(cur_revenue::DOUBLE / nullif(cur_spend, 0), 2) AS cur_roas,
       round(prev_revenue::DOUBLE / nullif(prev_spend, 0), 2) AS prev_roas
FROM g
