-- Month-to-date credits of non-warehouse services as of 2025-12-20.
SELECT service_type, sum(credits_used) AS credits_used, sum(credits_billed) AS credits_billed
FROM service_metering WHERE usage_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-20'
  AND service_type NOT IN ('WAREHOUSE_METERING', 'WAREHOUSE_METERING_READER')
GROUP BY 1 ORDER BY credits_billed DESC
