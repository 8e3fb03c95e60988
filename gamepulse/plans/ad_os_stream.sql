-- Streamed page-view measures: ad_os_daily for every day and channel with rows.
WITH v AS (
  SELECT l.referer_ip, l.pvi, l.os, c.game_id, c.source, CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) AS d
  FROM ad_log_new l JOIN ad_cnf c ON l.token = c.token
  WHERE try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
)
SELECT strftime(d, '%Y-%m-%d') AS day_time, game_id, source,
       CAST(count(DISTINCT referer_ip) AS BIGINT) AS ip_count,
       CAST(count(*) AS BIGINT) AS pv_count,
       CAST(count(DISTINCT pvi) AS BIGINT) AS uv_count,
       CAST(count_if(coalesce(os = 'Windows', false)) AS BIGINT) AS windows_count,
       CAST(count_if(coalesce(os IN ('iPhone/iPod', 'iPad'), false)) AS BIGINT) AS ios_count,
       CAST(count_if(coalesce(os = 'Android', false)) AS BIGINT) AS android_count
FROM v GROUP BY d, game_id, source
