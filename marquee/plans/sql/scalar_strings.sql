-- String functions per advertiser.
SELECT client_id, trim(client_name) || ' / ' || vertical AS label, lpad(client_id::VARCHAR, 8, '0') AS padded_id,
       left(trim(client_name), 5) AS name_prefix, rtrim(tier) AS tier_rtrimmed,
       regexp_replace(comment, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+', '<email>', 'g') AS comment_redacted,
       regexp_extract(comment, '@([A-Za-z0-9.-]+)', 1) AS first_mail_domain,
       to_base64(encode(trim(client_name))) AS name_base64
FROM advertiser
