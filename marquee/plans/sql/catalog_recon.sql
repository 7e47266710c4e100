-- Users with at least five information_schema look-ups in a day.
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log WHERE lower(query_text) LIKE '%information_schema%')
SELECT user_name, start_time::DATE AS day, count(*) AS lookups, count(DISTINCT database_name) AS distinct_databases,
       min(start_time) AS first_at, max(start_time) AS last_at
FROM q GROUP BY 1, 2 HAVING count(*) >= 5
