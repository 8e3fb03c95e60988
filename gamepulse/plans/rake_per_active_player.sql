-- Rake coins per active player of each game and mode on 2024-01-15.
WITH modes(mode, system_type) AS (
  VALUES ('cj', 16101), ('zj', 16102), ('gj', 16103), ('dj', 16104), ('br', 22), ('gs', 41),
         ('lf', 30), ('tr', 71), ('fq', 21), ('zjh', 40), ('by', 80), ('wrnn', 72)
), logs AS (
  SELECT uid, system_type, trigger_time, dt, uid AS player, NULL AS coin FROM log_coin
  UNION ALL
  SELECT uid, system_type, trigger_time, dt, NULL, coin FROM log_pump
)
SELECT '2024-01-15' AS day_time, g.game_id, m.mode, CAST(m.system_type AS INTEGER) AS system_type,
       count(DISTINCT l.player) AS active_players,
       CAST(coalesce(sum(l.coin), 0) AS BIGINT) AS rake_coins,
       CASE WHEN count(DISTINCT l.player) > 0
            THEN coalesce(sum(l.coin), 0) / CAST(count(DISTINCT l.player) AS DOUBLE) END AS rake_per_player
FROM logs l
JOIN modes m ON m.system_type = l.system_type
JOIN player p ON p.id = l.uid
JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
WHERE l.dt IN ('20240115', '20240116') AND l.trigger_time >= 1705276800000 AND l.trigger_time < 1705363200000
GROUP BY g.game_id, m.mode, m.system_type
