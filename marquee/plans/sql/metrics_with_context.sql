-- Year-to-date KPIs per advertiser with its three best documents for 'budget pacing'.
WITH f AS (SELECT DISTINCT ON (perf_id) * FROM daily_performance WHERE perf_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-20'),
k AS (SELECT client_id, sum(spend) AS total_spend, round(sum(revenue)::DOUBLE / nullif(sum(spend), 0), 2) AS roas FROM f GROUP BY 1),
d AS (SELECT c.doc_id, c.client_id, regexp_extract_all(lower(c.content), '[\p{L}\p{N}]+') AS toks
      FROM campaign_doc c JOIN advertiser a ON c.client_id = a.client_id),
t AS (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term FROM d),
p AS (SELECT doc_id, term, count(*) AS tf, any_value(dl) AS dl FROM t GROUP BY ALL),
s AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('budget pacing'), '[\p{L}\p{N}]+')) AS term),
sc AS (SELECT p.doc_id, sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / s.avgdl))) AS score
       FROM q JOIN p ON q.term = p.term JOIN df ON df.term = p.term, s GROUP BY ALL),
r AS (SELECT d.client_id, sc.doc_id, round(sc.score, 6) AS score,
             row_number() OVER (PARTITION BY d.client_id ORDER BY round(sc.score, 6) DESC, sc.doc_id) AS rank
      FROM sc JOIN d ON sc.doc_id = d.doc_id WHERE sc.score > 0)
SELECT k.client_id, k.total_spend, k.roas, r.rank::INTEGER AS rank, r.doc_id, r.score
FROM k LEFT JOIN r ON k.client_id = r.client_id AND r.rank <= 3
