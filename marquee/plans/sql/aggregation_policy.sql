-- Spend per vertical and channel, only groups with at least five advertisers.
WITH f AS (SELECT DISTINCT ON (perf_id) d.*, a.vertical, c.channel_name FROM daily_performance d
           JOIN ad_campaign k ON d.campaign_id = k.campaign_id JOIN advertiser a ON d.client_id = a.client_id
           JOIN media_channel c ON d.channel_id = c.channel_id)
SELECT vertical, channel_name, count(DISTINCT client_id) AS clients, sum(spend) AS total_spend
FROM f GROUP BY 1, 2 HAVING count(DISTINCT client_id) >= 5
