-- Views, visitors and IPs per game, channel and hour of 2024-01-15.
WITH v AS (
  SELECT l.referer_ip, l.pvi, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
)
SELECT '2024-01-15' AS day_time, CAST(hour(event_time) AS INTEGER) AS hour, game_id, source,
       CAST(count(DISTINCT referer_ip) AS BIGINT) AS ip_count,
       CAST(count(*) AS BIGINT) AS pv_count,
       CAST(count(DISTINCT pvi) AS BIGINT) AS uv_count
FROM v GROUP BY hour(event_time), game_id, source
