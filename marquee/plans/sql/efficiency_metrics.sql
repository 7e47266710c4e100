-- Efficiency metrics per channel and month.
WITH f AS (SELECT DISTINCT ON (perf_id) d.*, c.channel_name FROM daily_performance d
           JOIN ad_campaign k ON d.campaign_id = k.campaign_id JOIN advertiser a ON d.client_id = a.client_id
           JOIN media_channel c ON d.channel_id = c.channel_id)
SELECT channel_name, date_trunc('month', perf_date)::DATE AS perf_month,
       round(sum(revenue)::DOUBLE / nullif(sum(spend), 0), 2) AS roas,
       round(sum(clicks)::DOUBLE * 100 / nullif(sum(impressions), 0), 3) AS ctr,
       round(sum(spend)::DOUBLE * 1000 / nullif(sum(impressions), 0), 2) AS cpm,
       round(sum(spend)::DOUBLE / nullif(sum(clicks), 0), 2) AS cpc,
       round(sum(conversions)::DOUBLE * 100 / nullif(sum(clicks), 0), 2) AS cvr,
       round(sum(spend)::DOUBLE * 100 / nullif(sum(daily_budget_allocation), 0), 1) AS utilization
FROM f GROUP BY 1, 2
