-- One row per login event.
SELECT DISTINCT ON (event_id) * FROM login_history ORDER BY event_id
