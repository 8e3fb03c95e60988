-- payments_daily rows that break the serving table's declared constraints, with the first reason.
WITH p AS (
WITH r AS (
  SELECT g.game_id, w.play_wear, p.channel_id, y.player_id, y.amount, (p.reg_time >= 1705276800 AND p.reg_time < 1705363200) AS is_new
  FROM log_player_pay y
  JOIN game_info g ON g.app_id = y.app_id
  JOIN playwear_info w ON w.game_id = g.game_id
  JOIN player p ON p.id = y.player_id AND p.app_id = y.app_id
  WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1
)
SELECT '2024-01-15' AS day_time, game_id, channel_id AS source,
       CAST(count(DISTINCT player_id) AS BIGINT) AS pay_count,
       CAST(sum(amount) AS BIGINT) AS pay_money,
       CAST(count(DISTINCT CASE WHEN is_new THEN player_id END) AS BIGINT) AS new_pay_count,
       CAST(sum(CASE WHEN is_new THEN amount ELSE 0 END) AS BIGINT) AS new_pay_money,
       CAST(count(DISTINCT CASE WHEN NOT is_new THEN player_id END) AS BIGINT) AS old_pay_count,
       CAST(sum(CASE WHEN NOT is_new THEN amount ELSE 0 END) AS BIGINT) AS old_pay_money,
       play_wear
FROM r GROUP BY game_id, channel_id, play_wear

)
SELECT *, CASE
    WHEN day_time IS NULL THEN 'day_time:null'
    WHEN game_id IS NULL THEN 'game_id:null'
    WHEN length(game_id) > 64 THEN 'game_id:too_long'
    WHEN source IS NULL THEN 'source:null'
    WHEN length(source) > 64 THEN 'source:too_long'
    WHEN play_wear IS NULL THEN 'play_wear:null' END AS reason
FROM p
WHERE day_time IS NULL OR game_id IS NULL OR length(game_id) > 64 OR source IS NULL OR length(source) > 64
   OR play_wear IS NULL
