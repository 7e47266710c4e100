-- Spend, revenue and ROAS per channel over the 30 days to 2025-12-20.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance
           WHERE perf_date BETWEEN DATE '2025-11-20' AND DATE '2025-12-20')
SELECT c.channel_name, round(sum(f.spend), 0) AS total_spend, round(sum(f.revenue), 0) AS total_revenue,
       round(sum(f.revenue)::DOUBLE / nullif(sum(f.spend), 0), 2) AS roas
FROM f JOIN media_channel c ON f.channel_id = c.channel_id
GROUP BY c.channel_name
ORDER BY total_spend DESC
