-- payments_daily for every day 2024-01-10..2024-01-23, cohorts judged per day.
WITH y AS (
  SELECT y.*, (DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER)) AS pay_day FROM log_player_pay y WHERE y.pay_status = 1
    AND (DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER)) BETWEEN DATE '2024-01-10' AND DATE '2024-01-23'
    AND (CAST(try_strptime(y.dt, '%Y%m%d') AS DATE) - (DATE '1970-01-01' + CAST(floor(y.pay_time / 86400) AS INTEGER))) IN (0, 1)
), r AS (
  SELECT y.pay_day, g.game_id, w.play_wear, p.channel_id, y.player_id, y.amount,
         (DATE '1970-01-01' + CAST(floor(p.reg_time / 86400) AS INTEGER)) = y.pay_day AS is_new
  FROM y
  JOIN game_info g ON g.app_id = y.app_id
  JOIN playwear_info w ON w.game_id = g.game_id
  JOIN player p ON p.id = y.player_id AND p.app_id = y.app_id
)
SELECT strftime(pay_day, '%Y-%m-%d') AS day_time, game_id, channel_id AS source,
       CAST(count(DISTINCT player_id) AS BIGINT) AS pay_count,
       CAST(sum(amount) AS BIGINT) AS pay_money,
       CAST(count(DISTINCT CASE WHEN is_new THEN player_id END) AS BIGINT) AS new_pay_count,
       CAST(sum(CASE WHEN is_new THEN amount ELSE 0 END) AS BIGINT) AS new_pay_money,
       CAST(count(DISTINCT CASE WHEN NOT is_new THEN player_id END) AS BIGINT) AS old_pay_count,
       CAST(sum(CASE WHEN NOT is_new THEN amount ELSE 0 END) AS BIGINT) AS old_pay_money,
       play_wear
FROM r GROUP BY pay_day, game_id, channel_id, play_wear
