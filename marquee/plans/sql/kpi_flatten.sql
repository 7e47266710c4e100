-- The flat daily KPI view.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance)
SELECT f.perf_id, f.campaign_id, f.client_id, f.channel_id, f.perf_date, f.impressions, f.clicks, f.conversions,
       f.spend, f.revenue, f.daily_budget_allocation, k.campaign_name, k.objective, k.budget, k.start_date,
       k.end_date, a.client_name, a.vertical, a.tier, c.channel_name, c.channel_type,
       date_trunc('month', f.perf_date)::DATE AS perf_month, date_trunc('quarter', f.perf_date)::DATE AS perf_quarter,
       year(f.perf_date)::INTEGER AS perf_year
FROM f JOIN ad_campaign k ON f.campaign_id = k.campaign_id
       JOIN advertiser a ON f.client_id = a.client_id
       JOIN media_channel c ON f.channel_id = c.channel_id
