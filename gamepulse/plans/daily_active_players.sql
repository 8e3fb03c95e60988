-- Distinct active players per game and main channel on 2024-01-15, zero-filled.
WITH a AS (
  SELECT g.game_id, p.channel_id, count(DISTINCT c.uid) AS active_players, count(*) AS events
  FROM log_coin c JOIN player p ON p.id = c.uid JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000 GROUP BY 1, 2
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source,
       CAST(coalesce(a.active_players, 0) AS BIGINT) AS active_players,
       CAST(coalesce(a.events, 0) AS BIGINT) AS events
FROM source_info s LEFT JOIN a ON a.game_id = s.game_id AND a.channel_id = s.source
WHERE s.level = 1
