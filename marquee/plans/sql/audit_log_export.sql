-- Login rows exported by the 2025-12-31 12:00 run: 09:00 inclusive to 11:55 exclusive, repeats kept.
SELECT event_id, event_timestamp, user_name, client_ip, reported_client_type, is_success, error_code, error_message,
       first_authentication_factor, second_authentication_factor
FROM login_history WHERE event_timestamp >= TIMESTAMP '2025-12-31 09:00:00' AND event_timestamp < TIMESTAMP '2025-12-31 11:55:00'
