-- Revenue per paying and per active player for each game on 2024-01-15.
WITH money AS (
  SELECT g.game_id, coalesce(sum(y.amount), 0) AS revenue, count(DISTINCT y.player_id) AS payers
  FROM log_player_pay y JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1 GROUP BY 1
), act AS (
  SELECT g.game_id, count(DISTINCT c.uid) AS active_players
  FROM log_coin c JOIN player p ON p.id = c.uid JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000 GROUP BY 1
)
SELECT '2024-01-15' AS day_time, g.game_id,
       CAST(coalesce(money.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(money.payers, 0) AS BIGINT) AS payers,
       CAST(coalesce(act.active_players, 0) AS BIGINT) AS active_players,
       CASE WHEN money.payers > 0 THEN money.revenue / money.payers END AS arppu,
       CASE WHEN act.active_players > 0 THEN coalesce(money.revenue, 0) / act.active_players END AS arpu
FROM (SELECT DISTINCT game_id FROM game_info) g
LEFT JOIN money ON money.game_id = g.game_id LEFT JOIN act ON act.game_id = g.game_id
