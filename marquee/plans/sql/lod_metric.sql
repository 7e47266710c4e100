-- Each campaign's spend beside its advertiser's total spend.
WITH f AS (SELECT DISTINCT ON (perf_id) d.* FROM daily_performance d
           JOIN ad_campaign k ON d.campaign_id = k.campaign_id JOIN advertiser a ON d.client_id = a.client_id),
g AS (SELECT client_id, campaign_id, sum(spend) AS campaign_spend FROM f GROUP BY 1, 2)
SELECT client_id, campaign_id, campaign_spend, sum(campaign_spend) OVER (PARTITION BY client_id) AS client_spend,
       round(campaign_spend::DOUBLE * 100 / nullif(sum(campaign_spend) OVER (PARTITION BY client_id), 0), 2) AS share_pct
FROM g
