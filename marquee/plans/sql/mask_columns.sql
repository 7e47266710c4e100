-- Campaign budgets and advertiser comments as the privileged and the analyst role see them.
SELECT 'ACCOUNTADMIN' AS principal, k.campaign_id, a.client_name, a.comment, k.budget
FROM ad_campaign k JOIN advertiser a ON k.client_id = a.client_id
UNION ALL
SELECT 'ANALYST', k.campaign_id, a.client_name, regexp_replace(a.comment, '.+@', '***@', 'g'), NULL
FROM ad_campaign k JOIN advertiser a ON k.client_id = a.client_id
