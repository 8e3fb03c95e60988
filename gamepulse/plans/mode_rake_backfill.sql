-- mode_rake_daily for every day 2024-01-10..2024-01-23, rows filed on their day or the next.
WITH spine AS (
  SELECT g.game_id, g.app_id, s.source
  FROM (SELECT DISTINCT game_id, app_id FROM game_info) g
  JOIN source_info s ON s.game_id = g.game_id AND s.level = 1
), act AS (
  SELECT (DATE '1970-01-01' + CAST(floor(c.trigger_time / 86400000) AS INTEGER)) AS d, c.system_type, c.coin, p.app_id, p.channel_id, CAST(try_strptime(c.dt, '%Y%m%d') AS DATE) AS f
  FROM log_pump c JOIN player p ON c.uid = p.id
), a AS (
  SELECT d, app_id, channel_id,
         sum(CASE WHEN system_type = 16101 THEN coin ELSE 0 END) AS cj_tax,
         sum(CASE WHEN system_type = 16102 THEN coin ELSE 0 END) AS zj_tax,
         sum(CASE WHEN system_type = 16103 THEN coin ELSE 0 END) AS gj_tax,
         sum(CASE WHEN system_type = 16104 THEN coin ELSE 0 END) AS dj_tax,
         sum(CASE WHEN system_type = 22 THEN coin ELSE 0 END) AS br_tax,
         sum(CASE WHEN system_type = 41 THEN coin ELSE 0 END) AS gs_tax,
         sum(CASE WHEN system_type = 30 THEN coin ELSE 0 END) AS lf_tax,
         sum(CASE WHEN system_type = 71 THEN coin ELSE 0 END) AS tr_tax,
         sum(CASE WHEN system_type = 21 THEN coin ELSE 0 END) AS fq_tax,
         sum(CASE WHEN system_type = 40 THEN coin ELSE 0 END) AS zjh_tax,
         sum(CASE WHEN system_type = 80 THEN coin ELSE 0 END) AS by_tax,
         sum(CASE WHEN system_type = 72 THEN coin ELSE 0 END) AS wrnn_tax
  FROM act WHERE d BETWEEN DATE '2024-01-10' AND DATE '2024-01-23' AND (f - d) IN (0, 1)
  GROUP BY d, app_id, channel_id
), days AS (
  SELECT CAST(x AS DATE) AS d FROM range(DATE '2024-01-10', DATE '2024-01-24', INTERVAL 1 DAY) t(x)
)
SELECT strftime(days.d, '%Y-%m-%d') AS day_time, sp.game_id, sp.source,
       CAST(coalesce(a.cj_tax, 0) AS BIGINT) AS cj_tax,
       CAST(coalesce(a.zj_tax, 0) AS BIGINT) AS zj_tax,
       CAST(coalesce(a.gj_tax, 0) AS BIGINT) AS gj_tax,
       CAST(coalesce(a.dj_tax, 0) AS BIGINT) AS dj_tax,
       CAST(coalesce(a.br_tax, 0) AS BIGINT) AS br_tax,
       CAST(coalesce(a.gs_tax, 0) AS BIGINT) AS gs_tax,
       CAST(coalesce(a.lf_tax, 0) AS BIGINT) AS lf_tax,
       CAST(coalesce(a.tr_tax, 0) AS BIGINT) AS tr_tax,
       CAST(coalesce(a.fq_tax, 0) AS BIGINT) AS fq_tax,
       CAST(coalesce(a.zjh_tax, 0) AS BIGINT) AS zjh_tax,
       CAST(coalesce(a.by_tax, 0) AS BIGINT) AS by_tax,
       CAST(coalesce(a.wrnn_tax, 0) AS BIGINT) AS wrnn_tax,
       's1' AS play_wear
FROM days CROSS JOIN spine sp
LEFT JOIN a ON a.d = days.d AND a.app_id = sp.app_id AND a.channel_id = sp.source
