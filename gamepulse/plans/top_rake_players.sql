-- Ten players with most rake per game on 2024-01-15.
WITH a AS (
  SELECT g.game_id, c.uid, coalesce(sum(c.coin), 0) AS rake_coins, count(*) AS rake_events
  FROM log_pump c JOIN player p ON p.id = c.uid JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY rake_coins DESC, uid ASC) AS rank FROM a
)
SELECT '2024-01-15' AS day_time, game_id, CAST(rank AS INTEGER) AS rank, uid,
       CAST(rake_coins AS BIGINT) AS rake_coins, CAST(rake_events AS BIGINT) AS rake_events
FROM r WHERE rank <= 10
