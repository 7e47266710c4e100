-- Login events after checkpoint 0, one per event id.
SELECT DISTINCT ON (event_id) event_id, event_timestamp, user_name, client_ip, reported_client_type, is_success, error_code,
       error_message, first_authentication_factor, second_authentication_factor, client_version
FROM login_history WHERE event_id > 0 ORDER BY event_id
