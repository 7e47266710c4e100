-- Per-region indexes: each analyst role searches its region; other roles are refused.
WITH d AS (SELECT c.doc_id, c.data_region AS b, regexp_extract_all(lower(c.content), '[\p{L}\p{N}]+') AS toks
           FROM campaign_doc c JOIN advertiser a ON c.client_id = a.client_id),
t AS (SELECT doc_id, b, len(toks) AS dl, unnest(toks) AS term FROM d),
p AS (SELECT doc_id, b, term, count(*) AS tf, any_value(dl) AS dl FROM t GROUP BY ALL),
s AS (SELECT b, count(*) AS n, avg(len(toks)) AS avgdl FROM d GROUP BY b),
df AS (SELECT b, term, count(*) AS df FROM p GROUP BY ALL),
routes(role, b) AS (VALUES ('AMER_ANALYST', 'AMER'), ('EMEA_ANALYST', 'EMEA'), ('APJ_ANALYST', 'APJ')),
req AS (SELECT role, query FROM (VALUES ('AMER_ANALYST'), ('EMEA_ANALYST'), ('APJ_ANALYST'), ('INTERN')) r(role),
        (VALUES ('budget pacing'), ('Werbung Angebot')) x(query)),
q AS (SELECT DISTINCT req.role, req.query, routes.b, unnest(regexp_extract_all(lower(req.query), '[\p{L}\p{N}]+')) AS term
      FROM req JOIN routes ON req.role = routes.role),
sc AS (SELECT q.role, q.query, p.doc_id,
              sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / s.avgdl))) AS score
       FROM q JOIN p ON q.term = p.term AND q.b = p.b JOIN df ON df.term = p.term AND df.b = p.b JOIN s ON s.b = p.b
       GROUP BY ALL),
ranked AS (SELECT role, query, doc_id, round(score, 6) AS score,
                  row_number() OVER (PARTITION BY role, query ORDER BY round(score, 6) DESC, doc_id) AS rank
           FROM sc WHERE score > 0)
SELECT role, query, 'ok' AS status, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 5
UNION ALL SELECT role, query, 'refused', NULL, NULL, NULL FROM req WHERE role NOT IN (SELECT role FROM routes)
