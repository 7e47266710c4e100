-- Declared key, not-null and enumeration violations of the campaign tables.
SELECT 'advertiser' AS table_name, 'duplicate_key' AS rule, count(*) - count(DISTINCT client_id) AS violations FROM advertiser
UNION ALL SELECT 'advertiser', 'null_client_id', count(*) FILTER (WHERE client_id IS NULL) FROM advertiser
UNION ALL SELECT 'advertiser', 'null_client_name', count(*) FILTER (WHERE client_name IS NULL) FROM advertiser
UNION ALL SELECT 'advertiser', 'null_vertical', count(*) FILTER (WHERE vertical IS NULL) FROM advertiser
UNION ALL SELECT 'advertiser', 'null_tier', count(*) FILTER (WHERE tier IS NULL) FROM advertiser
UNION ALL SELECT 'advertiser', 'enum_tier', count(*) FILTER (WHERE tier NOT IN ('Enterprise', 'Mid-Market', 'SMB')) FROM advertiser
UNION ALL SELECT 'ad_campaign', 'duplicate_key', count(*) - count(DISTINCT campaign_id) FROM ad_campaign
UNION ALL SELECT 'ad_campaign', 'null_' || c, n FROM (UNPIVOT (SELECT count(*) FILTER (WHERE campaign_id IS NULL) AS campaign_id,
  count(*) FILTER (WHERE client_id IS NULL) AS client_id, count(*) FILTER (WHERE channel_id IS NULL) AS channel_id,
  count(*) FILTER (WHERE campaign_name IS NULL) AS campaign_name, count(*) FILTER (WHERE objective IS NULL) AS objective,
  count(*) FILTER (WHERE budget IS NULL) AS budget, count(*) FILTER (WHERE start_date IS NULL) AS start_date,
  count(*) FILTER (WHERE end_date IS NULL) AS end_date, count(*) FILTER (WHERE status IS NULL) AS status FROM ad_campaign)
  ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL SELECT 'ad_campaign', 'enum_objective', count(*) FILTER (WHERE objective NOT IN ('Brand Awareness', 'Lead Generation', 'Direct Response', 'Retargeting')) FROM ad_campaign
UNION ALL SELECT 'daily_performance', 'duplicate_key', count(*) - count(DISTINCT perf_id) FROM daily_performance
UNION ALL SELECT 'daily_performance', 'null_' || c, n FROM (UNPIVOT (SELECT count(*) FILTER (WHERE perf_id IS NULL) AS perf_id,
  count(*) FILTER (WHERE campaign_id IS NULL) AS campaign_id, count(*) FILTER (WHERE channel_id IS NULL) AS channel_id,
  count(*) FILTER (WHERE client_id IS NULL) AS client_id, count(*) FILTER (WHERE perf_date IS NULL) AS perf_date,
  count(*) FILTER (WHERE impressions IS NULL) AS impressions, count(*) FILTER (WHERE clicks IS NULL) AS clicks,
  count(*) FILTER (WHERE conversions IS NULL) AS conversions, count(*) FILTER (WHERE spend IS NULL) AS spend,
  count(*) FILTER (WHERE revenue IS NULL) AS revenue, count(*) FILTER (WHERE daily_budget_allocation IS NULL) AS daily_budget_allocation
  FROM daily_performance) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL SELECT 'daily_performance', 'orphan_campaign', count(*) FROM daily_performance d WHERE NOT EXISTS (SELECT 1 FROM ad_campaign k WHERE k.campaign_id = d.campaign_id)
UNION ALL SELECT 'media_channel', 'duplicate_key', count(*) - count(DISTINCT channel_id) FROM media_channel
UNION ALL SELECT 'media_channel', 'null_channel_id', count(*) FILTER (WHERE channel_id IS NULL) FROM media_channel
UNION ALL SELECT 'media_channel', 'null_channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM media_channel
UNION ALL SELECT 'media_channel', 'null_channel_type', count(*) FILTER (WHERE channel_type IS NULL) FROM media_channel
UNION ALL SELECT 'media_channel', 'enum_channel_type', count(*) FILTER (WHERE channel_type NOT IN ('Digital', 'Video', 'Audio')) FROM media_channel
