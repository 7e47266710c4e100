-- Failed logins of the 24 hours to 2025-12-31 12:00.
SELECT DISTINCT ON (event_id) event_id, event_timestamp, user_name, client_ip, error_code, error_message
FROM login_history WHERE is_success = 'NO'
  AND event_timestamp BETWEEN TIMESTAMP '2025-12-30 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00'
ORDER BY event_id
