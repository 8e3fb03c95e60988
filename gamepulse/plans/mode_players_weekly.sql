-- Distinct players per game and mode over 2024-01-15..2024-01-21.
WITH r AS (
  SELECT c.uid, c.system_type, (DATE '1970-01-01' + CAST(floor(c.trigger_time / 86400000) AS INTEGER)) AS d, CAST(try_strptime(c.dt, '%Y%m%d') AS DATE) AS f
  FROM log_coin c WHERE c.system_type IN (16101, 16102, 16103, 16104, 22, 41, 30, 71, 21, 40, 80, 72)
)
SELECT '2024-01-21' AS week_end, g.game_id, CASE r.system_type WHEN 16101 THEN 'cj' WHEN 16102 THEN 'zj' WHEN 16103 THEN 'gj' WHEN 16104 THEN 'dj' WHEN 22 THEN 'br' WHEN 41 THEN 'gs' WHEN 30 THEN 'lf' WHEN 71 THEN 'tr' WHEN 21 THEN 'fq' WHEN 40 THEN 'zjh' WHEN 80 THEN 'by' WHEN 72 THEN 'wrnn' END AS mode, r.system_type,
       CAST(count(DISTINCT r.uid) AS BIGINT) AS players
FROM r JOIN player p ON p.id = r.uid JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
WHERE r.d BETWEEN DATE '2024-01-15' AND DATE '2024-01-21' AND (r.f - r.d) IN (0, 1)
GROUP BY g.game_id, r.system_type
