-- Month-end projection for December 2025 against a 12,000 credit limit.
WITH s AS (SELECT coalesce(sum(credits_billed), 0) AS spend_to_date FROM service_metering
           WHERE usage_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-20')
SELECT DATE '2025-12-01' AS month, spend_to_date, 20 AS days_elapsed, 31 AS days_in_month,
       round(spend_to_date * 31 / 20, 2) AS projected,
       round(round(spend_to_date * 31 / 20, 2) * 100 / 12000, 1) AS projected_pct,
       round(spend_to_date * 31 / 20, 2) > 12000 * 110 / 100 AS alert
FROM s
