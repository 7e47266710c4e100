-- Consecutive successful logins too far apart for the time between them.
WITH s AS (SELECT DISTINCT ON (event_id) * FROM login_history WHERE is_success = 'YES'),
l AS (SELECT event_id, user_name, event_timestamp,
             CASE WHEN regexp_full_match(client_ip, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
                   AND list_max(list_transform(string_split(client_ip, '.'), lambda x: x::INT)) <= 255
                  THEN string_split(client_ip, '.')[2]::DOUBLE * 180 / 255 - 90 END AS lat,
             CASE WHEN regexp_full_match(client_ip, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
                   AND list_max(list_transform(string_split(client_ip, '.'), lambda x: x::INT)) <= 255
                  THEN string_split(client_ip, '.')[3]::DOUBLE * 360 / 255 - 180 END AS lon
      FROM s),
p AS (SELECT *, lag(event_id) OVER w AS prev_event_id, lag(event_timestamp) OVER w AS prev_ts,
             lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM l WINDOW w AS (PARTITION BY user_name ORDER BY event_timestamp, event_id)),
d AS (SELECT event_id, prev_event_id, user_name,
             2 * 6371 * asin(least(sqrt(pow(sin(radians(lat - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)), 1)) AS km,
             (epoch_us(event_timestamp) - epoch_us(prev_ts)) / 3.6e9 AS hours
      FROM p WHERE prev_event_id IS NOT NULL AND lat IS NOT NULL AND plat IS NOT NULL)
SELECT event_id, prev_event_id, user_name, km, hours, CASE WHEN hours <> 0 THEN km / hours END AS kmh
FROM d WHERE km > 0 AND (hours = 0 OR km / nullif(hours, 0) > 900)
