-- Queries run under a role the user did not hold (directly, below a held role, or PUBLIC) at start time.
WITH RECURSIVE q AS (SELECT DISTINCT ON (query_id) * FROM query_log),
live(query_id, role) AS (
  SELECT q.query_id, g.name FROM q JOIN grant_history g
    ON g.granted_to = 'USER' AND g.granted_on = 'ROLE' AND g.grantee_name = q.user_name
   AND g.created_on <= q.start_time AND (g.deleted_on IS NULL OR g.deleted_on > q.start_time)
  UNION
  SELECT live.query_id, g.name FROM live JOIN q ON q.query_id = live.query_id JOIN grant_history g
    ON g.granted_to = 'ROLE' AND g.granted_on = 'ROLE' AND g.grantee_name = live.role
   AND g.created_on <= q.start_time AND (g.deleted_on IS NULL OR g.deleted_on > q.start_time))
SELECT query_id, user_name, role_name, start_time, query_type FROM q
WHERE role_name <> 'PUBLIC' AND NOT EXISTS (SELECT 1 FROM live WHERE live.query_id = q.query_id AND live.role = q.role_name)
