-- BM25 top 10 per request among EMEA or APJ campaign briefs (statistics over all documents).
WITH d AS (SELECT c.doc_id, regexp_extract_all(lower(c.content), '[\p{L}\p{N}]+') AS toks
           FROM campaign_doc c JOIN advertiser a ON c.client_id = a.client_id),
t AS (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term FROM d),
p AS (SELECT doc_id, term, count(*) AS tf, any_value(dl) AS dl FROM t GROUP BY ALL),
s AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
r(request_id, query) AS (VALUES (1, 'budget pacing'), (2, 'Zielgruppe Reichweite'), (3, 'viewability attribution lift'),
                                (4, 'café résumé'), (5, 'zzqx')),
q AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM r),
sc AS (SELECT q.request_id, p.doc_id,
              sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / s.avgdl))) AS score
       FROM q JOIN p ON q.term = p.term JOIN df ON df.term = p.term, s GROUP BY ALL)
SELECT request_id::INTEGER AS request_id, rank::INTEGER AS rank, doc_id, score FROM (
  SELECT request_id, doc_id, round(score, 6) AS score,
         row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id) AS rank
  FROM sc WHERE score > 0 AND doc_id IN (SELECT doc_id FROM campaign_doc WHERE doc_type = 'Campaign Brief' AND data_region IN ('EMEA', 'APJ'))) WHERE rank <= 10
