-- Privileges users would lose at 2025-12-31 12:00 if SYSADMIN's role grants were revoked.
WITH RECURSIVE g AS (SELECT * FROM grant_history WHERE created_on <= TIMESTAMP '2025-12-31 12:00:00'
                     AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-12-31 12:00:00')),
g2 AS (SELECT * FROM g WHERE NOT (granted_to = 'ROLE' AND granted_on = 'ROLE' AND grantee_name = 'SYSADMIN')),
u AS (SELECT grantee_name AS user_name, name AS role FROM g WHERE granted_to = 'USER' AND granted_on = 'ROLE'
      UNION SELECT grantee_name, 'PUBLIC' FROM g WHERE granted_to = 'USER'),
e AS (SELECT grantee_name AS parent, name AS child FROM g WHERE granted_to = 'ROLE' AND granted_on = 'ROLE'),
e2 AS (SELECT grantee_name AS parent, name AS child FROM g2 WHERE granted_to = 'ROLE' AND granted_on = 'ROLE'),
h(user_name, role) AS (SELECT * FROM u UNION SELECT h.user_name, e.child FROM h JOIN e ON h.role = e.parent),
h2(user_name, role) AS (SELECT * FROM u UNION SELECT h2.user_name, e2.child FROM h2 JOIN e2 ON h2.role = e2.parent),
before AS (SELECT DISTINCT h.user_name, g.privilege, g.granted_on, g.name FROM h
           JOIN g ON g.grantee_name = h.role AND g.granted_to = 'ROLE' AND g.granted_on <> 'ROLE'),
after AS (SELECT DISTINCT h2.user_name, g2.privilege, g2.granted_on, g2.name FROM h2
          JOIN g2 ON g2.grantee_name = h2.role AND g2.granted_to = 'ROLE' AND g2.granted_on <> 'ROLE')
SELECT * FROM before EXCEPT SELECT * FROM after
