-- First successful login after a brute-force attack, with what the user did in the next hour.
WITH l AS (SELECT DISTINCT ON (event_id) * FROM login_history),
x AS (SELECT * FROM l WHERE is_success = 'NO'),
atk AS (SELECT a.event_id, a.user_name, a.event_timestamp AS t FROM x a JOIN x b ON a.user_name = b.user_name
        AND b.event_timestamp BETWEEN a.event_timestamp - INTERVAL 10 MINUTE AND a.event_timestamp GROUP BY ALL HAVING count(*) >= 3),
ok AS (SELECT event_id, user_name, event_timestamp AS t, client_ip FROM l WHERE is_success = 'YES'),
tk AS (SELECT o.*, (SELECT count(*) FROM atk a WHERE a.user_name = o.user_name AND a.t >= o.t - INTERVAL 24 HOUR AND a.t < o.t) AS failures
       FROM ok o WHERE EXISTS (SELECT 1 FROM atk a WHERE a.user_name = o.user_name AND a.t >= o.t - INTERVAL 24 HOUR AND a.t < o.t
         AND NOT EXISTS (SELECT 1 FROM ok p WHERE p.user_name = o.user_name AND p.t >= a.t AND p.t < o.t))),
q AS (SELECT DISTINCT ON (query_id) * FROM query_log),
s AS (SELECT DISTINCT query_id FROM (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_history)
      WHERE list_has_any(o.columns, ['EMAIL', 'PHONE', 'SSN', 'CARD_NUMBER', 'BIRTH_DATE', 'HOME_ADDRESS']))
SELECT tk.event_id, tk.user_name, tk.t AS login_time, tk.client_ip, tk.failures, count(q.query_id) AS queries,
       count(*) FILTER (q.query_type = 'UNLOAD') AS unloads, count(s.query_id) AS sensitive_reads
FROM tk LEFT JOIN q ON q.user_name = tk.user_name AND q.start_time >= tk.t AND q.start_time < tk.t + INTERVAL 1 HOUR
LEFT JOIN s ON s.query_id = q.query_id GROUP BY ALL
