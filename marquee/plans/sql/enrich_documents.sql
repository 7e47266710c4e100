-- Documents with advertiser, campaign and channel names.
SELECT d.doc_id, d.client_id, a.client_name, d.campaign_id, coalesce(k.campaign_name, 'N/A') AS campaign_name,
       coalesce(c.channel_name, 'N/A') AS channel_name, d.doc_type, d.title, d.content, d.created_date, d.data_region
FROM campaign_doc d JOIN advertiser a ON d.client_id = a.client_id
LEFT JOIN ad_campaign k ON d.campaign_id = k.campaign_id
LEFT JOIN media_channel c ON k.channel_id = c.channel_id
