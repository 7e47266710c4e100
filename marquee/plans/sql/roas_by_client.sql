-- Top 10 advertisers by quarter-to-date ROAS as of 2025-12-20.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance
           WHERE perf_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-20')
SELECT a.client_name, a.vertical, sum(f.spend) AS total_spend, sum(f.revenue) AS total_revenue,
       round(sum(f.revenue)::DOUBLE / nullif(sum(f.spend), 0), 2) AS roas
FROM f JOIN advertiser a ON f.client_id = a.client_id
GROUP BY a.client_name, a.vertical
ORDER BY roas DESC NULLS LAST, client_name, vertical
LIMIT 10
