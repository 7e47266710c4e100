-- Role grants that no query of the 30 days up to 2025-12-31 12:00 needed.
WITH RECURSIVE g AS (SELECT * FROM grant_history WHERE created_on <= TIMESTAMP '2025-12-31 12:00:00'
                     AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-12-31 12:00:00')),
u AS (SELECT grantee_name AS user_name, name AS role_name, min(created_on) AS granted_at FROM g
      WHERE granted_to = 'USER' AND granted_on = 'ROLE' GROUP BY ALL),
e AS (SELECT grantee_name AS parent, name AS child FROM g WHERE granted_to = 'ROLE' AND granted_on = 'ROLE'),
h(user_name, role_name, used) AS (SELECT user_name, role_name, role_name FROM u
                                  UNION SELECT h.user_name, h.role_name, e.child FROM h JOIN e ON h.used = e.parent),
n AS (SELECT h.user_name, h.role_name, max(q.start_time) AS last_needed FROM h
      JOIN query_log q ON q.user_name = h.user_name AND q.role_name = h.used AND q.start_time <= TIMESTAMP '2025-12-31 12:00:00'
      WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.user_name = h.user_name AND o.used = h.used AND o.role_name <> h.role_name)
      GROUP BY ALL)
SELECT u.user_name, u.role_name, u.granted_at, n.last_needed FROM u LEFT JOIN n ON u.user_name = n.user_name AND u.role_name = n.role_name
WHERE n.last_needed IS NULL OR n.last_needed < TIMESTAMP '2025-12-01 12:00:00'
