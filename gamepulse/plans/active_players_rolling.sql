-- Players active in the last 1, 7 and 30 days per game, for each day of 2024-01-10..2024-01-23.
WITH active AS (
  SELECT DISTINCT g.game_id, c.uid, CAST(epoch_ms(c.trigger_time) AS DATE) AS day
  FROM log_coin c
  JOIN player p ON c.uid = p.id
  JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE CAST(strptime(c.dt, '%Y%m%d') AS DATE) - CAST(epoch_ms(c.trigger_time) AS DATE) IN (0, 1)
), spine AS (
  SELECT g.game_id, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT game_id FROM game_info) g,
       (SELECT unnest(generate_series(DATE '2024-01-10', DATE '2024-01-23', INTERVAL 1 DAY)) AS day) d
)
SELECT strftime(s.day, '%Y-%m-%d') AS day_time, s.game_id,
       CAST(count(DISTINCT CASE WHEN a.day = s.day THEN a.uid END) AS DOUBLE) AS active_1d,
       CAST(count(DISTINCT CASE WHEN a.day > s.day - 7 THEN a.uid END) AS DOUBLE) AS active_7d,
       CAST(count(DISTINCT a.uid) AS DOUBLE) AS active_30d
FROM spine s LEFT JOIN active a ON a.game_id = s.game_id AND a.day <= s.day AND a.day > s.day - 30
GROUP BY s.day, s.game_id
