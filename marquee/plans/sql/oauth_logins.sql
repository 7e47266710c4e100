-- Logins of the hour to 2025-12-31 12:00 from the reporting client or with an OAuth first factor.
SELECT DISTINCT ON (event_id) event_id, event_timestamp, user_name, client_application_id, reported_client_type,
       first_authentication_factor, is_success, error_message
FROM login_history
WHERE event_timestamp BETWEEN TIMESTAMP '2025-12-31 11:00:00' AND TIMESTAMP '2025-12-31 12:00:00'
  AND (coalesce(lower(client_application_id) LIKE '%reportdesk%', false) OR first_authentication_factor = 'OAUTH_ACCESS_TOKEN')
ORDER BY event_id
