-- Each mode's share of a game's rake on 2024-01-15.
WITH a AS (
  SELECT g.game_id, c.system_type, coalesce(sum(c.coin), 0) AS rake_coins
  FROM log_pump c JOIN player p ON p.id = c.uid JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
  WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000 AND c.system_type IN (16101, 16102, 16103, 16104, 22, 41, 30, 71, 21, 40, 80, 72) GROUP BY 1, 2
)
SELECT '2024-01-15' AS day_time, game_id, CASE system_type WHEN 16101 THEN 'cj' WHEN 16102 THEN 'zj' WHEN 16103 THEN 'gj' WHEN 16104 THEN 'dj' WHEN 22 THEN 'br' WHEN 41 THEN 'gs' WHEN 30 THEN 'lf' WHEN 71 THEN 'tr' WHEN 21 THEN 'fq' WHEN 40 THEN 'zjh' WHEN 80 THEN 'by' WHEN 72 THEN 'wrnn' END AS mode, CAST(rake_coins AS BIGINT) AS rake_coins,
       CASE WHEN sum(rake_coins) OVER (PARTITION BY game_id) <> 0
            THEN rake_coins / sum(rake_coins) OVER (PARTITION BY game_id) END AS share
FROM a
