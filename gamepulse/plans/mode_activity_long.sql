-- Players, raked players, rake events and coins per game, player channel and mode on 2024-01-15.
WITH gp AS (
  SELECT p.id, g.game_id, p.channel_id FROM player p JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
), r AS (
  SELECT c.uid, c.system_type, 1 AS play, 0 AS rake, CAST(NULL AS BIGINT) AS coin FROM log_coin c WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000
  UNION ALL
  SELECT c.uid, c.system_type, 0, 1, c.coin FROM log_pump c WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000
)
SELECT '2024-01-15' AS day_time, gp.game_id, gp.channel_id AS source,
       CASE r.system_type WHEN 16101 THEN 'cj' WHEN 16102 THEN 'zj' WHEN 16103 THEN 'gj' WHEN 16104 THEN 'dj' WHEN 22 THEN 'br' WHEN 41 THEN 'gs' WHEN 30 THEN 'lf' WHEN 71 THEN 'tr' WHEN 21 THEN 'fq' WHEN 40 THEN 'zjh' WHEN 80 THEN 'by' WHEN 72 THEN 'wrnn' END AS mode, r.system_type,
       CAST(count(DISTINCT CASE WHEN play = 1 THEN uid END) AS BIGINT) AS players,
       CAST(count(DISTINCT CASE WHEN rake = 1 THEN uid END) AS BIGINT) AS rake_players,
       CAST(sum(rake) AS BIGINT) AS rake_events,
       CAST(coalesce(sum(coin), 0) AS BIGINT) AS rake_coins
FROM r JOIN gp ON gp.id = r.uid
WHERE r.system_type IN (16101, 16102, 16103, 16104, 22, 41, 30, 71, 21, 40, 80, 72)
GROUP BY gp.game_id, gp.channel_id, r.system_type
