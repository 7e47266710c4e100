-- Five lowest year-to-date CVRs among non-TV campaigns with more than 1,000 clicks.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance
           WHERE perf_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-20')
SELECT k.campaign_name, a.client_name, c.channel_name, sum(f.clicks) AS total_clicks,
       sum(f.conversions) AS total_conversions,
       round(sum(f.conversions)::DOUBLE * 100 / sum(f.clicks), 2) AS cvr
FROM f JOIN ad_campaign k ON f.campaign_id = k.campaign_id
       JOIN advertiser a ON f.client_id = a.client_id
       JOIN media_channel c ON f.channel_id = c.channel_id
WHERE c.channel_name <> 'Connected TV'
GROUP BY k.campaign_name, a.client_name, c.channel_name
HAVING sum(f.clicks) > 1000
ORDER BY cvr, campaign_name, client_name, channel_name
LIMIT 5
