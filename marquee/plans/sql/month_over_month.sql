-- December 2025 to date against November 2025 per service.
WITH a AS (SELECT service_type, sum(credits_billed) AS s FROM service_metering
           WHERE usage_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-20' GROUP BY 1),
     b AS (SELECT service_type, sum(credits_billed) AS s FROM service_metering
           WHERE usage_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY 1)
SELECT service_type, coalesce(a.s, 0) AS credits_this_month, coalesce(b.s, 0) AS credits_last_month,
       coalesce(a.s, 0) - coalesce(b.s, 0) AS delta,
       round((coalesce(a.s, 0) - coalesce(b.s, 0))::DOUBLE * 100 / nullif(coalesce(b.s, 0), 0), 1) AS pct_change
FROM a FULL JOIN b USING (service_type) ORDER BY credits_this_month DESC
