-- Distinct raked players and rake events per game mode, app and main channel on 2024-01-15.
WITH spine AS (
  SELECT g.game_id, g.app_id, s.source
  FROM (SELECT DISTINCT game_id, app_id FROM game_info) g
  JOIN source_info s ON s.game_id = g.game_id AND s.level = 1
), act AS (
  SELECT c.uid, c.system_type, c.coin, p.app_id, p.channel_id
  FROM log_pump c JOIN player p ON c.uid = p.id
  WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000
), a AS (
  SELECT app_id, channel_id,
         count(DISTINCT CASE WHEN system_type = 16101 THEN uid END) AS cj_tax_uc,
         count_if(coalesce(system_type = 16101, false)) AS cj_tax_c,
         count(DISTINCT CASE WHEN system_type = 16102 THEN uid END) AS zj_tax_uc,
         count_if(coalesce(system_type = 16102, false)) AS zj_tax_c,
         count(DISTINCT CASE WHEN system_type = 16103 THEN uid END) AS gj_tax_uc,
         count_if(coalesce(system_type = 16103, false)) AS gj_tax_c,
         count(DISTINCT CASE WHEN system_type = 16104 THEN uid END) AS dj_tax_uc,
         count_if(coalesce(system_type = 16104, false)) AS dj_tax_c,
         count(DISTINCT CASE WHEN system_type = 22 THEN uid END) AS br_tax_uc,
         count_if(coalesce(system_type = 22, false)) AS br_tax_c,
         count(DISTINCT CASE WHEN system_type = 41 THEN uid END) AS gs_tax_uc,
         count_if(coalesce(system_type = 41, false)) AS gs_tax_c,
         count(DISTINCT CASE WHEN system_type = 30 THEN uid END) AS lf_tax_uc,
         count_if(coalesce(system_type = 30, false)) AS lf_tax_c,
         count(DISTINCT CASE WHEN system_type = 71 THEN uid END) AS tr_tax_uc,
         count_if(coalesce(system_type = 71, false)) AS tr_tax_c,
         count(DISTINCT CASE WHEN system_type = 21 THEN uid END) AS fq_tax_uc,
         count_if(coalesce(system_type = 21, false)) AS fq_tax_c,
         count(DISTINCT CASE WHEN system_type = 40 THEN uid END) AS zjh_tax_uc,
         count_if(coalesce(system_type = 40, false)) AS zjh_tax_c,
         count(DISTINCT CASE WHEN system_type = 80 THEN uid END) AS by_tax_uc,
         count_if(coalesce(system_type = 80, false)) AS by_tax_c,
         count(DISTINCT CASE WHEN system_type = 72 THEN uid END) AS wrnn_tax_uc,
         count_if(coalesce(system_type = 72, false)) AS wrnn_tax_c
  FROM act GROUP BY app_id, channel_id
)
SELECT '2024-01-15' AS day_time, sp.game_id, sp.source,
       CAST(coalesce(a.cj_tax_uc, 0) AS BIGINT) AS cj_tax_uc,
       CAST(coalesce(a.cj_tax_c, 0) AS BIGINT) AS cj_tax_c,
       CAST(coalesce(a.zj_tax_uc, 0) AS BIGINT) AS zj_tax_uc,
       CAST(coalesce(a.zj_tax_c, 0) AS BIGINT) AS zj_tax_c,
       CAST(coalesce(a.gj_tax_uc, 0) AS BIGINT) AS gj_tax_uc,
       CAST(coalesce(a.gj_tax_c, 0) AS BIGINT) AS gj_tax_c,
       CAST(coalesce(a.dj_tax_uc, 0) AS BIGINT) AS dj_tax_uc,
       CAST(coalesce(a.dj_tax_c, 0) AS BIGINT) AS dj_tax_c,
       CAST(coalesce(a.br_tax_uc, 0) AS BIGINT) AS br_tax_uc,
       CAST(coalesce(a.br_tax_c, 0) AS BIGINT) AS br_tax_c,
       CAST(coalesce(a.gs_tax_uc, 0) AS BIGINT) AS gs_tax_uc,
       CAST(coalesce(a.gs_tax_c, 0) AS BIGINT) AS gs_tax_c,
       CAST(coalesce(a.lf_tax_uc, 0) AS BIGINT) AS lf_tax_uc,
       CAST(coalesce(a.lf_tax_c, 0) AS BIGINT) AS lf_tax_c,
       CAST(coalesce(a.tr_tax_uc, 0) AS BIGINT) AS tr_tax_uc,
       CAST(coalesce(a.tr_tax_c, 0) AS BIGINT) AS tr_tax_c,
       CAST(coalesce(a.fq_tax_uc, 0) AS BIGINT) AS fq_tax_uc,
       CAST(coalesce(a.fq_tax_c, 0) AS BIGINT) AS fq_tax_c,
       CAST(coalesce(a.zjh_tax_uc, 0) AS BIGINT) AS zjh_tax_uc,
       CAST(coalesce(a.zjh_tax_c, 0) AS BIGINT) AS zjh_tax_c,
       CAST(coalesce(a.by_tax_uc, 0) AS BIGINT) AS by_tax_uc,
       CAST(coalesce(a.by_tax_c, 0) AS BIGINT) AS by_tax_c,
       CAST(coalesce(a.wrnn_tax_uc, 0) AS BIGINT) AS wrnn_tax_uc,
       CAST(coalesce(a.wrnn_tax_c, 0) AS BIGINT) AS wrnn_tax_c,
       's1' AS play_wear, CAST(sp.app_id AS INTEGER) AS app_id
FROM spine sp LEFT JOIN a ON a.app_id = sp.app_id AND a.channel_id = sp.source
