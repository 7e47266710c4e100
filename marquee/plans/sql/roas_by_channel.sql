-- Year-to-date ROAS per channel as of 2025-12-20.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance
           WHERE perf_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-20')
SELECT c.channel_name, sum(f.spend) AS total_spend, sum(f.revenue) AS total_revenue,
       round(sum(f.revenue)::DOUBLE / nullif(sum(f.spend), 0), 2) AS roas
FROM f JOIN media_channel c ON f.channel_id = c.channel_id
GROUP BY c.channel_name
ORDER BY roas DESC NULLS LAST, channel_name
