-- 'budget pacing' searched on behalf of every mapped user (and one unknown caller), access lists enforced.
WITH d AS (SELECT c.doc_id, c.authorized_ids, regexp_extract_all(lower(c.content), '[\p{L}\p{N}]+') AS toks
           FROM campaign_doc c JOIN advertiser a ON c.client_id = a.client_id),
t AS (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term FROM d),
p AS (SELECT doc_id, term, count(*) AS tf, any_value(dl) AS dl FROM t GROUP BY ALL),
s AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('budget pacing'), '[\p{L}\p{N}]+')) AS term),
sc AS (SELECT p.doc_id, sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / s.avgdl))) AS score
       FROM q JOIN p ON q.term = p.term JOIN df ON df.term = p.term, s GROUP BY ALL),
callers AS (SELECT DISTINCT user_name AS caller FROM account_map UNION SELECT 'NO_SUCH_USER'),
acc AS (SELECT user_name AS caller, list(DISTINCT account_id) AS accounts FROM account_map GROUP BY 1),
allowed AS (SELECT acc.caller, d.doc_id FROM acc JOIN d ON len(list_intersect(acc.accounts, coalesce(d.authorized_ids, []))) > 0),
ranked AS (SELECT a.caller, sc.doc_id, round(sc.score, 6) AS score,
                  row_number() OVER (PARTITION BY a.caller ORDER BY round(sc.score, 6) DESC, sc.doc_id) AS rank
           FROM allowed a JOIN sc ON a.doc_id = sc.doc_id WHERE sc.score > 0)
SELECT caller, 'ok' AS status, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 10
UNION ALL
SELECT caller, 'no_account', NULL, NULL, NULL FROM callers WHERE caller NOT IN (SELECT caller FROM acc)
