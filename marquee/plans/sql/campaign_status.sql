-- Campaign status recomputed as of 2025-12-20.
SELECT campaign_id, end_date, status AS stored_status,
       CASE WHEN end_date >= DATE '2025-12-20' THEN 'Active' ELSE 'Completed' END AS status_as_of,
       status <> (CASE WHEN end_date >= DATE '2025-12-20' THEN 'Active' ELSE 'Completed' END) AS changed
FROM ad_campaign
