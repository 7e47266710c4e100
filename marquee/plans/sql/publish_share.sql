-- Document metadata published to the EMEA analyst.
SELECT doc_id, client_id, campaign_id, doc_type, title, created_date, data_region FROM campaign_doc WHERE data_region = 'EMEA'
