-- Daily metering rows of the 30 days to 2025-12-20.
SELECT usage_date, service_type, credits_used, credits_billed FROM service_metering
WHERE usage_date BETWEEN DATE '2025-11-20' AND DATE '2025-12-20'
ORDER BY usage_date DESC, credits_billed DESC, service_type
