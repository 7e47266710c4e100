-- December 2025 against November: what more queries, and costlier ones, did to each warehouse's credits.
WITH m AS (SELECT warehouse_name w, month(start_time) = 12 AS late, sum(credits_used) c FROM (SELECT DISTINCT * FROM warehouse_metering)
           WHERE start_time >= TIMESTAMP '2025-11-01' AND start_time < TIMESTAMP '2026-01-01' GROUP BY ALL),
q AS (SELECT warehouse_name w, month(start_time) = 12 AS late, count(DISTINCT query_id) n FROM query_log
      WHERE start_time >= TIMESTAMP '2025-11-01' AND start_time < TIMESTAMP '2026-01-01' GROUP BY ALL),
a AS (SELECT w, late, c, 0 AS n FROM m UNION ALL SELECT w, late, 0, n FROM q),
s AS (SELECT w AS warehouse_name, coalesce(sum(c) FILTER (NOT late), 0)::DECIMAL(28, 6) AS credits_before,
             coalesce(sum(c) FILTER (late), 0)::DECIMAL(28, 6) AS credits_after,
             coalesce(sum(n) FILTER (NOT late), 0)::BIGINT AS queries_before, coalesce(sum(n) FILTER (late), 0)::BIGINT AS queries_after
      FROM a WHERE w IS NOT NULL GROUP BY w)
SELECT *, CASE WHEN queries_before > 0 AND queries_after > 0 THEN (queries_after - queries_before) * (credits_before::DOUBLE / queries_before) END AS volume_effect,
       CASE WHEN queries_before > 0 AND queries_after > 0 THEN queries_after * (credits_after::DOUBLE / queries_after - credits_before::DOUBLE / queries_before) END AS cost_effect
FROM s
