-- CASE, COALESCE and NULLIF per campaign.
SELECT campaign_id,
       CASE WHEN budget >= 50000 THEN 'large' WHEN budget >= 10000 THEN 'medium' ELSE 'small' END AS budget_band,
       coalesce(CASE objective WHEN 'Brand Awareness' THEN 'BA' WHEN 'Lead Generation' THEN 'LG'
                               WHEN 'Direct Response' THEN 'DR' WHEN 'Retargeting' THEN 'RT' END, '??') AS objective_code,
       nullif(status, 'Active') AS inactive_status, coalesce(nullif(channel_id, 4), 0) AS channel_unless_tv
FROM ad_campaign
