-- Payment rows stored more than once, with the revenue they would double count.
SELECT player_id, app_id, amount, pay_time, pay_status, dt, CAST(count(*) AS BIGINT) AS copies,
       CAST(amount * (count(*) - 1) AS BIGINT) AS surplus_amount
FROM log_player_pay GROUP BY player_id, app_id, amount, pay_time, pay_status, dt HAVING count(*) > 1
