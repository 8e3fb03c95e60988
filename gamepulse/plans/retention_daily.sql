-- Day-1 and day-7 retention of players registered on 2024-01-15, per game and main channel.
WITH n AS (
  SELECT p.id, g.game_id, p.channel_id
  FROM player p JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE p.reg_time >= 1705276800 AND p.reg_time < 1705363200
), a1 AS (
  SELECT DISTINCT uid FROM log_coin
  WHERE dt IN ('20240116', '20240117') AND trigger_time >= 1705363200000 AND trigger_time < 1705449600000
), a7 AS (
  SELECT DISTINCT uid FROM log_coin
  WHERE dt IN ('20240122', '20240123') AND trigger_time >= 1705881600000 AND trigger_time < 1705968000000
), r AS (
  SELECT n.game_id, n.channel_id, count(*) AS new_players,
         count(a1.uid) AS retained_d1, count(a7.uid) AS retained_d7
  FROM n LEFT JOIN a1 ON a1.uid = n.id LEFT JOIN a7 ON a7.uid = n.id
  GROUP BY n.game_id, n.channel_id
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source,
       CAST(coalesce(r.new_players, 0) AS BIGINT) AS new_players,
       CAST(coalesce(r.retained_d1, 0) AS BIGINT) AS retained_d1,
       CAST(coalesce(r.retained_d7, 0) AS BIGINT) AS retained_d7,
       CASE WHEN coalesce(r.new_players, 0) > 0 THEN r.retained_d1 / r.new_players END AS retention_d1,
       CASE WHEN coalesce(r.new_players, 0) > 0 THEN r.retained_d7 / r.new_players END AS retention_d7
FROM source_info s LEFT JOIN r ON r.game_id = s.game_id AND r.channel_id = s.source
WHERE s.level = 1
