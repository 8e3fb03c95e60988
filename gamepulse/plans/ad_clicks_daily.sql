-- Landing-page traffic and clicks per game and channel on 2024-01-15, every source_info row kept.
WITH v AS (
  SELECT l.referer_ip, l.uuid, l.log_type, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
), a AS (
  SELECT game_id, source,
         count(DISTINCT referer_ip) AS ip_count,
         count_if(coalesce(log_type = 'Load', false)) AS pv_count,
         count(DISTINCT uuid) AS uv_count,
         count_if(coalesce(log_type = 'Btn1Click', false)) AS btn1_count,
         count_if(coalesce(log_type = 'Btn2Click', false)) AS btn2_count,
         count_if(coalesce(log_type = 'Btn3Click', false)) AS btn3_count
  FROM v GROUP BY game_id, source
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source,
       CAST(coalesce(a.ip_count, 0) AS BIGINT) AS ip_count,
       CAST(coalesce(a.pv_count, 0) AS BIGINT) AS pv_count,
       CAST(coalesce(a.uv_count, 0) AS BIGINT) AS uv_count,
       CAST(coalesce(a.btn1_count, 0) AS BIGINT) AS btn1_count,
       CAST(coalesce(a.btn2_count, 0) AS BIGINT) AS btn2_count,
       CAST(coalesce(a.btn3_count, 0) AS BIGINT) AS btn3_count
FROM source_info s
LEFT JOIN a ON s.game_id = a.game_id AND s.source = a.source
