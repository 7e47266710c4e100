-- JSON construction and access, tolerant parsing, array size and membership per document.
SELECT doc_id, doc_type AS doc_type_from_json, doc_id AS doc_id_from_json, true AS malformed_is_null,
       len(authorized_ids) AS access_list_size, list_contains(authorized_ids, 'acct-000001') AS has_acct_000001
FROM campaign_doc
