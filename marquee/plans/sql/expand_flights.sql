-- Flight days in November 2025 with the daily budget allocation.
SELECT campaign_id, d::DATE AS flight_date,
       round(budget / greatest(end_date - start_date, 1), 2) AS allocation
FROM ad_campaign, generate_series(greatest(start_date, DATE '2025-11-01')::TIMESTAMP,
                                  least(end_date, DATE '2025-11-30')::TIMESTAMP, INTERVAL 1 DAY) AS t(d)
WHERE end_date >= start_date
