-- Successful revenue, payers and payments per game and UTC hour of 2024-01-15.
SELECT '2024-01-15' AS day_time, g.game_id, CAST(((y.pay_time // 3600) % 24) AS INTEGER) AS hour,
       CAST(sum(y.amount) AS BIGINT) AS revenue,
       CAST(count(DISTINCT y.player_id) AS BIGINT) AS payers,
       CAST(count(*) AS BIGINT) AS payments
FROM log_player_pay y JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id
WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1
GROUP BY 1, 2, 3
