-- ad_os_daily for every day 2024-01-10..2024-01-23, distinct counts per day.
WITH v AS (
  SELECT l.referer_ip, l.pvi, l.os, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) BETWEEN DATE '2024-01-10' AND DATE '2024-01-23'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
), a AS (
  SELECT CAST(event_time AS DATE) AS d, game_id, source, count(DISTINCT referer_ip) AS ip_count,
         count(*) AS pv_count,
         count(DISTINCT pvi) AS uv_count,
         count_if(coalesce(os = 'Windows', false)) AS windows_count,
         count_if(coalesce(os IN ('iPhone/iPod', 'iPad'), false)) AS ios_count,
         count_if(coalesce(os = 'Android', false)) AS android_count
  FROM v GROUP BY 1, 2, 3
), days AS (
  SELECT CAST(x AS DATE) AS d FROM range(DATE '2024-01-10', DATE '2024-01-24', INTERVAL 1 DAY) t(x)
)
SELECT strftime(days.d, '%Y-%m-%d') AS day_time, s.game_id, s.source,
       CAST(coalesce(a.ip_count, 0) AS BIGINT) AS ip_count,
       CAST(coalesce(a.pv_count, 0) AS BIGINT) AS pv_count,
       CAST(coalesce(a.uv_count, 0) AS BIGINT) AS uv_count,
       CAST(coalesce(a.windows_count, 0) AS BIGINT) AS windows_count,
       CAST(coalesce(a.ios_count, 0) AS BIGINT) AS ios_count,
       CAST(coalesce(a.android_count, 0) AS BIGINT) AS android_count
FROM days CROSS JOIN source_info s
LEFT JOIN a ON a.d = days.d AND s.game_id = a.game_id AND s.source = a.source
