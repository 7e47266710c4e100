-- Failed logins with at least three failures of the same name in the ten minutes up to them.
WITH f AS (SELECT DISTINCT ON (event_id) event_id, user_name, event_timestamp FROM login_history WHERE is_success = 'NO'),
c AS (SELECT a.event_id, a.user_name, a.event_timestamp, count(*) AS failures_in_window
      FROM f a JOIN f b ON a.user_name = b.user_name
       AND b.event_timestamp BETWEEN a.event_timestamp - INTERVAL 10 MINUTE AND a.event_timestamp
      GROUP BY ALL)
SELECT * FROM c WHERE failures_in_window >= 3
