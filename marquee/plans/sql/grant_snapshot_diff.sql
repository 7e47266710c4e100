-- Grants added and removed between 2025-11-01 and 2025-12-31 12:00.
WITH s1 AS (SELECT DISTINCT granted_to, grantee_name, privilege, granted_on, name FROM grant_history
            WHERE created_on <= TIMESTAMP '2025-11-01' AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-11-01')),
s2 AS (SELECT DISTINCT granted_to, grantee_name, privilege, granted_on, name FROM grant_history
       WHERE created_on <= TIMESTAMP '2025-12-31 12:00:00' AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2025-12-31 12:00:00'))
SELECT *, 'added' AS change FROM (SELECT * FROM s2 EXCEPT SELECT * FROM s1)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM s1 EXCEPT SELECT * FROM s2)
