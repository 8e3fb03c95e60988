-- Configured tokens with no ad_log or ad_log_new row on 2024-01-15.
WITH seen AS (
  SELECT token FROM ad_log WHERE CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
  UNION
  SELECT token FROM ad_log_new WHERE CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
)
SELECT c.token, c.game_id, c.source FROM ad_cnf c
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.token = c.token)
