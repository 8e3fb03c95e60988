-- Revenue and payers per game, registration day and days since registration.
SELECT g.game_id, strftime((DATE '1970-01-01' + CAST(floor(p.reg_time / 86400) AS INTEGER)), '%Y-%m-%d') AS reg_day,
       CAST((DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER)) - (DATE '1970-01-01' + CAST(floor(p.reg_time / 86400) AS INTEGER)) AS INTEGER) AS days_since_reg,
       CAST(count(DISTINCT y.player_id) AS BIGINT) AS payers,
       CAST(coalesce(sum(y.amount), 0) AS BIGINT) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM log_player_pay y JOIN player p ON p.id = y.player_id JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
WHERE y.pay_status = 1 AND y.pay_time IS NOT NULL AND p.reg_time IS NOT NULL
GROUP BY 1, 2, 3
