-- Sensitive grants of the day to 2025-12-31 12:00.
SELECT created_on, grantee_name, granted_to, name, privilege, granted_on, granted_by FROM grant_history
WHERE created_on BETWEEN TIMESTAMP '2025-12-30 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00'
  AND (privilege IN ('OWNERSHIP', 'CREATE USER', 'CREATE ROLE', 'MANAGE GRANTS', 'IMPORTED PRIVILEGES')
       OR (granted_on = 'ROLE' AND name = 'ACCOUNTADMIN'))
ORDER BY created_on DESC
