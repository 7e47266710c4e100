-- Document text without blank lines and trailing white space.
WITH l AS (SELECT doc_id, list_filter(list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, '\s+$', '')), lambda x: x <> '') AS lines
           FROM campaign_doc)
SELECT doc_id, array_to_string(lines, chr(10)) AS text, len(lines)::INTEGER AS line_count FROM l
