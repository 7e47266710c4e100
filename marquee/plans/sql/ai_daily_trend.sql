-- Daily AI service credits of the 90 days to 2025-12-20.
SELECT usage_date, credits_used, credits_billed FROM service_metering
WHERE service_type = 'AI_SERVICES' AND usage_date BETWEEN DATE '2025-09-21' AND DATE '2025-12-20'
ORDER BY usage_date DESC
