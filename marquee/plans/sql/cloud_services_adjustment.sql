-- Warehouse days since 2025-11-20 with a negative cloud-services adjustment.
SELECT usage_date, credits_used_cloud_services, credits_adjustment_cloud_services,
       credits_used_cloud_services + credits_adjustment_cloud_services AS billed_cloud_services
FROM service_metering WHERE service_type = 'WAREHOUSE_METERING'
  AND usage_date BETWEEN DATE '2025-11-20' AND DATE '2025-12-20' AND credits_adjustment_cloud_services < 0
ORDER BY billed_cloud_services DESC, usage_date
