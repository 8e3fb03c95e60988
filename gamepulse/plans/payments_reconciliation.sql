-- Successful payments by day, game and the first reason why the daily payment reports leave them out.
WITH p AS (
  SELECT l.*, count(*) AS copies, CAST(make_timestamp(l.pay_time * 1000000) AS DATE) AS d
  FROM log_player_pay l WHERE pay_status = 1 GROUP BY ALL
), r AS (
  SELECT p.*, g.game_id, CASE
      WHEN p.pay_time IS NULL THEN 'no_time'
      WHEN coalesce(date_diff('day', p.d, CAST(try_strptime(p.dt, '%Y%m%d') AS DATE)) NOT BETWEEN 0 AND 1, true) THEN 'outside_window'
      WHEN g.game_id IS NULL THEN 'no_game'
      WHEN NOT EXISTS (SELECT 1 FROM player x WHERE x.id = p.player_id) THEN 'unknown_player'
      WHEN NOT EXISTS (SELECT 1 FROM player x WHERE x.id = p.player_id AND x.app_id = p.app_id) THEN 'other_app'
      ELSE 'counted' END AS reason
  FROM p LEFT JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON p.app_id = g.app_id
)
SELECT strftime(d, '%Y-%m-%d') AS day_time, game_id, reason,
       CAST(sum(copies) AS BIGINT) AS payments, CAST(coalesce(sum(copies * amount), 0) AS BIGINT) AS revenue,
       CAST(sum(copies - 1) AS BIGINT) AS surplus_payments, CAST(coalesce(sum((copies - 1) * amount), 0) AS BIGINT) AS surplus_revenue
FROM r GROUP BY ALL
