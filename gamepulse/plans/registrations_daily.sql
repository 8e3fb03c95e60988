-- New accounts per game and main channel on 2024-01-15, zero-filled.
WITH n AS (
  SELECT g.game_id, p.channel_id, count(*) AS new_players
  FROM player p JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE p.reg_time >= 1705276800 AND p.reg_time < 1705363200
  GROUP BY 1, 2
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source, CAST(coalesce(n.new_players, 0) AS BIGINT) AS new_players
FROM source_info s LEFT JOIN n ON n.game_id = s.game_id AND n.channel_id = s.source
WHERE s.level = 1
