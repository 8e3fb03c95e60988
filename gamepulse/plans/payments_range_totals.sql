-- Payers (once across the range), revenue and payments per game and channel, 2024-01-10..2024-01-23.
WITH y AS (
  SELECT y.*, (DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER)) AS pay_day FROM log_player_pay y WHERE y.pay_status = 1
    AND (DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER)) BETWEEN DATE '2024-01-10' AND DATE '2024-01-23'
    AND (CAST(try_strptime(y.dt, '%Y%m%d') AS DATE) - (DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER))) IN (0, 1)
)
SELECT '2024-01-10' AS range_start, '2024-01-23' AS range_end, g.game_id, p.channel_id AS source,
       CAST(count(DISTINCT y.player_id) AS BIGINT) AS payers,
       CAST(sum(y.amount) AS BIGINT) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM y JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id
JOIN player p ON p.id = y.player_id AND p.app_id = y.app_id
GROUP BY g.game_id, p.channel_id
