-- Credits per service over the 30 days to 2025-12-20 with share of billed.
SELECT service_type, sum(credits_used) AS total_credits_used, sum(credits_billed) AS total_credits_billed,
       round(sum(credits_billed)::DOUBLE * 100 / nullif(sum(sum(credits_billed)) OVER (), 0), 1) AS pct_of_total
FROM service_metering WHERE usage_date BETWEEN DATE '2025-11-20' AND DATE '2025-12-20'
GROUP BY service_type ORDER BY total_credits_billed DESC, service_type
