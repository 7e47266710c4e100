-- Row counts of the campaign tables.
SELECT (SELECT count(*) FROM media_channel) AS channels, (SELECT count(*) FROM advertiser) AS clients,
       (SELECT count(*) FROM ad_campaign) AS campaigns, (SELECT count(*) FROM daily_performance) AS facts,
       (SELECT count(*) FROM campaign_doc) AS documents
