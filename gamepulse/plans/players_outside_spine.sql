-- Players no mode report can show, per game, channel and reason.
WITH r AS (
  SELECT g.game_id, p.channel_id,
         (SELECT max(s.level = 1) FROM source_info s WHERE s.game_id = g.game_id AND s.source = p.channel_id) AS main
  FROM player p LEFT JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
), k AS (
  SELECT game_id, channel_id,
         CASE WHEN game_id IS NULL THEN 'no_game' WHEN main IS NULL THEN 'unregistered'
              WHEN NOT main THEN 'not_level_1' END AS reason
  FROM r
)
SELECT game_id, channel_id, reason, CAST(count(*) AS BIGINT) AS players FROM k WHERE reason IS NOT NULL GROUP BY 1, 2, 3
