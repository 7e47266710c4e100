-- Access lists without accounts that no user is mapped to.
WITH live AS (SELECT list(DISTINCT account_id) AS ids FROM account_map),
d AS (SELECT doc_id, authorized_ids AS old, list_filter(authorized_ids, lambda x: x IS NOT NULL AND list_contains(ids, x)) AS new FROM campaign_doc, live)
SELECT doc_id, new AS authorized_ids, (coalesce(len(old), 0) - coalesce(len(new), 0))::INT AS removed FROM d
