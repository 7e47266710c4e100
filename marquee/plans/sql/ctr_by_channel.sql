-- Year-to-date CTR per channel as of 2025-12-20, without Connected TV.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance
           WHERE perf_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-20')
SELECT c.channel_name, sum(f.impressions) AS total_impressions, sum(f.clicks) AS total_clicks,
       round(sum(f.clicks)::DOUBLE * 100 / nullif(sum(f.impressions), 0), 3) AS ctr
FROM f JOIN media_channel c ON f.channel_id = c.channel_id
WHERE c.channel_name <> 'Connected TV'
GROUP BY c.channel_name
ORDER BY ctr DESC NULLS LAST
