-- Coding-assistant surface credits over the 30 days to 2025-12-20.
SELECT service_type, sum(credits_used) AS total_credits FROM service_metering
WHERE starts_with(service_type, 'CODE_ASSIST') AND usage_date BETWEEN DATE '2025-11-20' AND DATE '2025-12-20'
GROUP BY 1 ORDER BY total_credits DESC
