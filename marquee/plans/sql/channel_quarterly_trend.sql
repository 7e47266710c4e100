-- Quarterly spend, impressions and CPM of the Social Media channel.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance)
SELECT date_trunc('quarter', f.perf_date)::DATE AS perf_quarter, round(sum(f.spend), 0) AS total_spend,
       sum(f.impressions) AS total_impressions,
       round(sum(f.spend)::DOUBLE * 1000 / nullif(sum(f.impressions), 0), 2) AS cpm
FROM f JOIN media_channel c ON f.channel_id = c.channel_id
WHERE c.channel_name = 'Social Media'
GROUP BY 1 ORDER BY 1
