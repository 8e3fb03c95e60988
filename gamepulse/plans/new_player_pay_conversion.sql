-- Share of new players on 2024-01-15 per game and main channel who paid that day.
WITH n AS (
  SELECT g.game_id, p.channel_id, p.id,
         EXISTS (SELECT 1 FROM log_player_pay y WHERE y.player_id = p.id AND y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1) AS paid
  FROM player p JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE p.reg_time >= 1705276800 AND p.reg_time < 1705363200
), a AS (
  SELECT game_id, channel_id, count(*) AS new_players, count_if(coalesce(paid, false)) AS new_payers FROM n GROUP BY 1, 2
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source,
       CAST(coalesce(a.new_players, 0) AS BIGINT) AS new_players,
       CAST(coalesce(a.new_payers, 0) AS BIGINT) AS new_payers,
       CASE WHEN coalesce(a.new_players, 0) > 0 THEN a.new_payers / a.new_players END AS conversion
FROM source_info s LEFT JOIN a ON a.game_id = s.game_id AND a.channel_id = s.source
WHERE s.level = 1
