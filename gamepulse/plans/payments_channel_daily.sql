-- Payers and revenue per game and player channel on 2024-01-15, each payment once.
WITH r AS (
  SELECT g.game_id, p.channel_id, y.player_id, y.amount, (p.reg_time >= 1705276800 AND p.reg_time < 1705363200) AS is_new
  FROM log_player_pay y
  JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id
  JOIN player p ON p.id = y.player_id AND p.app_id = y.app_id
  WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1
)
SELECT '2024-01-15' AS day_time, game_id, channel_id AS source,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT player_id) AS BIGINT) AS pay_count,
       CAST(sum(amount) AS BIGINT) AS pay_money,
       CAST(count(DISTINCT CASE WHEN is_new THEN player_id END) AS BIGINT) AS new_pay_count,
       CAST(sum(CASE WHEN is_new THEN amount ELSE 0 END) AS BIGINT) AS new_pay_money,
       CAST(count(DISTINCT CASE WHEN NOT is_new THEN player_id END) AS BIGINT) AS old_pay_count,
       CAST(sum(CASE WHEN NOT is_new THEN amount ELSE 0 END) AS BIGINT) AS old_pay_money
FROM r GROUP BY game_id, channel_id
