-- Privileges each user holds at 2025-12-31 12:00, directly or through the role hierarchy.
WITH RECURSIVE g AS (SELECT * FROM grant_history WHERE created_on <= TIMESTAMP '2025-12-31 12:00:00'
                     AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-12-31 12:00:00')),
u AS (SELECT grantee_name AS user_name, name AS role FROM g WHERE granted_to = 'USER' AND granted_on = 'ROLE'
      UNION SELECT grantee_name, 'PUBLIC' FROM g WHERE granted_to = 'USER'),
e AS (SELECT grantee_name AS parent, name AS child FROM g WHERE granted_to = 'ROLE' AND granted_on = 'ROLE'),
h(user_name, role) AS (SELECT * FROM u UNION SELECT h.user_name, e.child FROM h JOIN e ON h.role = e.parent)
SELECT DISTINCT h.user_name, g.privilege, g.granted_on, g.name FROM h
JOIN g ON g.grantee_name = h.role AND g.granted_to = 'ROLE' AND g.granted_on <> 'ROLE'
