-- Events inside 25 hourly export windows, with the number of runs that export them.
WITH ev AS (SELECT 'login_history' AS log, event_id::VARCHAR AS event_key, event_timestamp AS event_time, user_name FROM login_history
            UNION SELECT 'query_log', query_id, start_time, user_name FROM query_log
            UNION SELECT 'access_history', query_id, query_start_time, user_name FROM access_history),
r AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-30 12:00:00', TIMESTAMP '2025-12-31 12:00:00', INTERVAL 1 HOUR)) AS run)
SELECT log, event_key, event_time, user_name, count(*)::INT AS runs FROM ev
JOIN r ON event_time >= run - INTERVAL 3 HOUR AND event_time < run - INTERVAL 5 MINUTE GROUP BY ALL
