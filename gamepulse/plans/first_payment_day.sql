-- Each paying player's first successful payment and days from registration to it.
WITH f AS (
  SELECT player_id, min(pay_time) AS first_pay_time FROM log_player_pay
  WHERE pay_status = 1 AND pay_time IS NOT NULL GROUP BY player_id
)
SELECT f.player_id, p.app_id, p.channel_id, f.first_pay_time,
       strftime((DATE '1970-01-01' + CAST(floor(f.first_pay_time / 86400) AS INTEGER)), '%Y-%m-%d') AS first_pay_day,
       CAST((DATE '1970-01-01' + CAST(floor(f.first_pay_time / 86400) AS INTEGER)) - (DATE '1970-01-01' + CAST(floor(p.reg_time / 86400) AS INTEGER)) AS INTEGER) AS reg_to_pay_days
FROM f JOIN player p ON p.id = f.player_id
