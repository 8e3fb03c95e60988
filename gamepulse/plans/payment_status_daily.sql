-- Payment attempts, payers and amounts per game and status on 2024-01-15.
SELECT '2024-01-15' AS day_time, g.game_id, y.pay_status,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT y.player_id) AS BIGINT) AS payers,
       CAST(sum(y.amount) AS BIGINT) AS amount
FROM log_player_pay y LEFT JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id
WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200
GROUP BY 1, 2, 3
