-- Histogram of distinct days seen per visitor, per game and channel, 2024-01-10..2024-01-23.
WITH v AS (
  SELECT l.pvi, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) BETWEEN DATE '2024-01-10' AND DATE '2024-01-23'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
), p AS (
  SELECT game_id, source, pvi, count(DISTINCT CAST(event_time AS DATE)) AS days_seen
  FROM v WHERE pvi IS NOT NULL GROUP BY 1, 2, 3
)
SELECT game_id, source, CAST(days_seen AS INTEGER) AS days_seen, CAST(count(*) AS BIGINT) AS visitors
FROM p GROUP BY 1, 2, 3
