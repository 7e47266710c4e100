-- Days left of each campaign on 2025-12-31; a week or less is a warning.
SELECT campaign_id, end_date, datediff('day', DATE '2025-12-31', end_date) AS days_remaining,
       CASE WHEN end_date < DATE '2025-12-31' THEN 'EXPIRED' WHEN end_date <= DATE '2026-01-07' THEN 'EXPIRING SOON' ELSE 'ACTIVE' END AS state
FROM ad_campaign
