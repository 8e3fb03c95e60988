-- Page views the ad reports drop, per day and first reason.
WITH r AS (
  SELECT l.token, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS t, c.game_id, c.source,
         EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source) AS registered
  FROM ad_log_new l LEFT JOIN ad_cnf c ON c.token = l.token
), k AS (
  SELECT token, t,
         CASE WHEN t IS NULL THEN 'no_time' WHEN game_id IS NULL THEN 'unknown_token'
              WHEN NOT registered THEN 'unregistered_channel' END AS reason
  FROM r
)
SELECT strftime(CAST(t AS DATE), '%Y-%m-%d') AS day_time, reason,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT token) AS BIGINT) AS tokens
FROM k WHERE reason IS NOT NULL GROUP BY 1, 2
