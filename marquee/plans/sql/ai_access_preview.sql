-- Users whose level of AI access would change if role names alone decided it.
WITH RECURSIVE g AS (SELECT * FROM grant_history WHERE created_on <= TIMESTAMP '2025-12-31 12:00:00'
                     AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-12-31 12:00:00')),
e AS (SELECT grantee_name AS parent, name AS child FROM g WHERE granted_to = 'ROLE' AND granted_on = 'ROLE'),
h(user_name, role) AS (
  SELECT * FROM (SELECT grantee_name, name FROM g WHERE granted_to = 'USER' AND granted_on = 'ROLE'
                 UNION SELECT grantee_name, 'PUBLIC' FROM g WHERE granted_to = 'USER')
  UNION SELECT h.user_name, e.child FROM h JOIN e ON h.role = e.parent),
d AS (SELECT grantee_name AS role, grant_name FROM ai_grant WHERE grant_kind = 'DATABASE ROLE' AND created_on <= TIMESTAMP '2025-12-31 12:00:00'
      AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-12-31 12:00:00')),
l AS (SELECT user_name,
             coalesce(max(CASE grant_name WHEN 'AI_USER' THEN 2 WHEN 'AI_FUNCTIONS_USER' THEN 1 END), 0) AS o,
             max(CASE WHEN h.role LIKE 'DATA\_%' ESCAPE '\' THEN 2 WHEN h.role LIKE 'MKT\_%' ESCAPE '\' OR h.role LIKE 'OPS\_%' ESCAPE '\' THEN 1 ELSE 0 END) AS n
      FROM h LEFT JOIN d ON h.role = d.role GROUP BY user_name),
c AS (SELECT DISTINCT request_id, user_name, CASE WHEN function_name IN ('AI_AGG', 'AI_SUMMARIZE_AGG') THEN 2 ELSE 1 END AS need FROM ai_usage
      WHERE function_name IS NOT NULL AND usage_time BETWEEN TIMESTAMP '2025-12-01 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00')
SELECT l.user_name, ['NONE', 'FUNCTIONS', 'FULL'][o + 1] AS old_level, ['NONE', 'FUNCTIONS', 'FULL'][n + 1] AS new_level,
       count(request_id) FILTER (o >= need AND n < need) AS lost_calls
FROM l LEFT JOIN c ON l.user_name = c.user_name WHERE o <> n GROUP BY ALL
