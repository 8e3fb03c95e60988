-- Share of 2024-01-15's payers per game who pay the same game again in the next seven days.
WITH y AS (
  SELECT g.game_id, y.player_id, y.pay_time FROM log_player_pay y JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = y.app_id
  WHERE y.pay_status = 1 AND y.pay_time IS NOT NULL
), a AS (
  SELECT game_id, player_id,
         count_if(coalesce(pay_time >= 1705276800 AND pay_time < 1705363200, false)) AS on_day,
         count_if(coalesce(pay_time >= 1705363200 AND pay_time < 1705968000, false)) AS later
  FROM y GROUP BY 1, 2
)
SELECT '2024-01-15' AS day_time, game_id, CAST(count(*) AS BIGINT) AS payers,
       CAST(count_if(coalesce(later > 0, false)) AS BIGINT) AS repeaters, count_if(coalesce(later > 0, false)) / count(*) AS repeat_rate
FROM a WHERE on_day > 0 GROUP BY game_id
