-- Spend of campaigns running on 2025-12-20, projected to the end of their flight.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance),
c AS (SELECT c.campaign_id, budget, (DATE '2025-12-20' - start_date + 1)::INT AS days_run, (end_date - start_date + 1)::INT AS flight_days,
             coalesce((SELECT sum(spend) FROM f WHERE f.campaign_id = c.campaign_id
                       AND perf_date BETWEEN c.start_date AND DATE '2025-12-20'), 0) AS spent
      FROM ad_campaign c WHERE DATE '2025-12-20' BETWEEN start_date AND end_date)
SELECT campaign_id, budget, days_run, flight_days, spent, round(spent::DOUBLE * flight_days / days_run, 2) AS projected,
       CASE WHEN budget <> 0 THEN spent::DOUBLE * flight_days / days_run / budget::DOUBLE END AS pacing FROM c
