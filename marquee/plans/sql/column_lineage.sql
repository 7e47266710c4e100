-- Column lineage with the shortest depth (at most 10 edges).
WITH RECURSIVE a AS (SELECT DISTINCT ON (query_id) * FROM access_history),
b AS (SELECT query_id, unnest(base_objects_accessed) AS b FROM a),
m AS (SELECT query_id, unnest(objects_modified) AS m FROM a),
p AS (SELECT b.b.object_name AS so, m.m.object_name AS mo, list_intersect(b.b.columns, m.m.columns) AS cols
      FROM b JOIN m USING (query_id)),
e AS (SELECT DISTINCT so || '.' || c AS src, mo || '.' || c AS dst FROM (SELECT so, mo, unnest(cols) AS c FROM p)),
e2 AS (SELECT * FROM e WHERE src <> dst),
r(source, target, depth) AS (
  SELECT src, dst, 1 FROM e2
  UNION
  SELECT r.source, e2.dst, r.depth + 1 FROM r JOIN e2 ON r.target = e2.src WHERE r.depth < 10)
SELECT source, target, min(depth)::INTEGER AS depth FROM r WHERE source <> target GROUP BY source, target
