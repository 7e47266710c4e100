-- Facts that pass validation: declared columns set, one version per perf_id, known keys, date inside the flight.
WITH r AS (SELECT DISTINCT * FROM daily_performance),
v AS (SELECT perf_id, count(*) AS n FROM r GROUP BY perf_id)
SELECT r.* FROM r JOIN v USING (perf_id)
JOIN ad_campaign k ON r.campaign_id = k.campaign_id
WHERE v.n = 1 AND r.client_id IN (SELECT client_id FROM advertiser) AND r.channel_id IN (SELECT channel_id FROM media_channel)
  AND r.perf_date BETWEEN k.start_date AND k.end_date
  AND r.perf_id IS NOT NULL AND r.campaign_id IS NOT NULL AND r.channel_id IS NOT NULL AND r.client_id IS NOT NULL
  AND r.perf_date IS NOT NULL AND r.impressions IS NOT NULL AND r.clicks IS NOT NULL AND r.conversions IS NOT NULL
  AND r.spend IS NOT NULL AND r.revenue IS NOT NULL AND r.daily_budget_allocation IS NOT NULL
