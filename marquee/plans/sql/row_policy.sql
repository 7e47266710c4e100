-- Documents visible per principal under the regional row policy.
SELECT p.principal, d.doc_id, d.client_id, d.data_region
FROM (VALUES ('GLOBAL_ANALYST'), ('AMER_ANALYST'), ('EMEA_ANALYST'), ('APJ_ANALYST'), ('INTERN')) p(principal)
JOIN campaign_doc d ON p.principal = 'GLOBAL_ANALYST' OR p.principal = d.data_region || '_ANALYST'
