-- Views and visitors per game, region and OS bucket on 2024-01-15.
WITH v AS (
  SELECT l.pvi, l.os, l.address, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
)
SELECT '2024-01-15' AS day_time, game_id, address,
       CASE WHEN os = 'Windows' THEN 'windows' WHEN os IN ('iPhone/iPod', 'iPad') THEN 'ios'
            WHEN os = 'Android' THEN 'android' ELSE 'other' END AS os_bucket,
       CAST(count(*) AS BIGINT) AS pv_count,
       CAST(count(DISTINCT pvi) AS BIGINT) AS uv_count
FROM v GROUP BY ALL
