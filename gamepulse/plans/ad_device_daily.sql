-- Page-view measures per game, channel and phone_model on 2024-01-15; groups with more than ten views.
WITH v AS (
  SELECT l.referer_ip, l.pvi, l.os, l.phone_model, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
)
SELECT '2024-01-15' AS day_time, game_id, source, trim(phone_model, ' ') AS phone_model,
       CAST(count(DISTINCT referer_ip) AS BIGINT) AS ip_count,
       CAST(count(*) AS BIGINT) AS pv_count,
       CAST(count(DISTINCT pvi) AS BIGINT) AS uv_count,
       CAST(count_if(coalesce(os = 'Windows', false)) AS BIGINT) AS windows_count,
       CAST(count_if(coalesce(os IN ('iPhone/iPod', 'iPad'), false)) AS BIGINT) AS ios_count,
       CAST(count_if(coalesce(os = 'Android', false)) AS BIGINT) AS android_count
FROM v
WHERE trim(phone_model, ' ') IS NOT NULL AND trim(phone_model, ' ') <> ''
GROUP BY game_id, source, trim(phone_model, ' ')
HAVING count(*) > 10
