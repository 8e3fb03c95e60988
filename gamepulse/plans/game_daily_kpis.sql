-- Headline figures per game on 2024-01-15.
WITH gp AS (
  SELECT p.id, g.game_id, p.reg_time FROM player p JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
), act AS (
  SELECT gp.game_id, count(DISTINCT c.uid) AS active_players
  FROM log_coin c JOIN gp ON gp.id = c.uid WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000 GROUP BY 1
), np AS (
  SELECT game_id, count(*) AS new_players FROM gp WHERE reg_time >= 1705276800 AND reg_time < 1705363200 GROUP BY 1
), pay AS (
  SELECT gp.game_id, count(DISTINCT y.player_id) AS payers, sum(y.amount) AS revenue
  FROM log_player_pay y JOIN gp ON gp.id = y.player_id WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1 GROUP BY 1
), rake AS (
  SELECT gp.game_id, sum(c.coin) AS rake_coins, count(*) AS rake_events
  FROM log_pump c JOIN gp ON gp.id = c.uid WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000 GROUP BY 1
)
SELECT '2024-01-15' AS day_time, g.game_id,
       CAST(coalesce(act.active_players, 0) AS BIGINT) AS active_players,
       CAST(coalesce(np.new_players, 0) AS BIGINT) AS new_players,
       CAST(coalesce(pay.payers, 0) AS BIGINT) AS payers,
       CAST(coalesce(pay.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(rake.rake_coins, 0) AS BIGINT) AS rake_coins,
       CAST(coalesce(rake.rake_events, 0) AS BIGINT) AS rake_events
FROM (SELECT DISTINCT game_id FROM game_info) g
LEFT JOIN act ON act.game_id = g.game_id
LEFT JOIN np ON np.game_id = g.game_id
LEFT JOIN pay ON pay.game_id = g.game_id
LEFT JOIN rake ON rake.game_id = g.game_id
