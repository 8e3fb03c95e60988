-- Ten players who spent most per game on 2024-01-15.
WITH a AS (
  SELECT g.game_id, y.player_id, coalesce(sum(y.amount), 0) AS pay_money, count(*) AS payments
  FROM log_player_pay y JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id
  WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pay_money DESC, player_id ASC) AS rank FROM a
)
SELECT '2024-01-15' AS day_time, game_id, CAST(rank AS INTEGER) AS rank, player_id,
       CAST(pay_money AS BIGINT) AS pay_money, CAST(payments AS BIGINT) AS payments
FROM r WHERE rank <= 10
