-- Landing-page loads, button clicks and click-through per game and channel on 2024-01-15.
WITH v AS (
  SELECT l.uuid, l.log_type, c.game_id, c.source
  FROM ad_log l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'),
                          '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
), a AS (
  SELECT game_id, source,
         count_if(coalesce(log_type = 'Load', false)) AS loads,
         count_if(coalesce(log_type IN ('Btn1Click', 'Btn2Click', 'Btn3Click'), false)) AS clicks,
         count(DISTINCT CASE WHEN log_type = 'Load' THEN uuid END) AS loaders,
         count(DISTINCT CASE WHEN log_type IN ('Btn1Click', 'Btn2Click', 'Btn3Click') THEN uuid END) AS clickers
  FROM v GROUP BY game_id, source
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source,
       CAST(coalesce(a.loads, 0) AS BIGINT) AS loads,
       CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(a.loaders, 0) AS BIGINT) AS loaders,
       CAST(coalesce(a.clickers, 0) AS BIGINT) AS clickers,
       CASE WHEN coalesce(a.loads, 0) > 0 THEN a.clicks / a.loads END AS click_through,
       CASE WHEN coalesce(a.loaders, 0) > 0 THEN a.clickers / a.loaders END AS visitor_click_rate
FROM source_info s
LEFT JOIN a ON s.game_id = a.game_id AND s.source = a.source
