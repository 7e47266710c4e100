-- Active campaigns (as of 2025-12-20) whose lifetime spend exceeds budget, top 20 by utilization.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance WHERE perf_date <= DATE '2025-12-20')
SELECT k.campaign_name, a.client_name, c.channel_name, k.budget, sum(f.spend) AS total_spend,
       round(sum(f.spend)::DOUBLE * 100 / k.budget, 1) AS budget_utilization_pct
FROM f JOIN ad_campaign k ON f.campaign_id = k.campaign_id
       JOIN advertiser a ON f.client_id = a.client_id
       JOIN media_channel c ON f.channel_id = c.channel_id
WHERE k.end_date >= DATE '2025-12-20'
GROUP BY k.campaign_name, a.client_name, c.channel_name, k.budget
HAVING sum(f.spend) > k.budget
ORDER BY budget_utilization_pct DESC, campaign_name, client_name, channel_name
LIMIT 20
