-- Monthly AI service credits since 2024-12-20.
SELECT date_trunc('month', usage_date)::DATE AS month, sum(credits_used) AS credits_used,
       sum(credits_billed) AS credits_billed
FROM service_metering WHERE service_type = 'AI_SERVICES' AND usage_date BETWEEN DATE '2024-12-20' AND DATE '2025-12-20'
GROUP BY 1 ORDER BY 1 DESC
