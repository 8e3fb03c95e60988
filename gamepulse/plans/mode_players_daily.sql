-- Distinct players per game mode, app and main channel on 2024-01-15, zero-filled over the spine.
WITH spine AS (
  SELECT g.game_id, g.app_id, s.source
  FROM (SELECT DISTINCT game_id, app_id FROM game_info) g
  JOIN source_info s ON s.game_id = g.game_id AND s.level = 1
), act AS (
  SELECT c.uid, c.system_type, p.app_id, p.channel_id
  FROM log_coin c JOIN player p ON c.uid = p.id
  WHERE c.dt IN ('20240115', '20240116') AND c.trigger_time >= 1705276800000 AND c.trigger_time < 1705363200000
), a AS (
  SELECT app_id, channel_id,
         count(DISTINCT CASE WHEN system_type = 16101 THEN uid END) AS cj_count,
         count(DISTINCT CASE WHEN system_type = 16102 THEN uid END) AS zj_count,
         count(DISTINCT CASE WHEN system_type = 16103 THEN uid END) AS gj_count,
         count(DISTINCT CASE WHEN system_type = 16104 THEN uid END) AS dj_count,
         count(DISTINCT CASE WHEN system_type = 22 THEN uid END) AS x_count,
         count(DISTINCT CASE WHEN system_type = 41 THEN uid END) AS gs_count,
         count(DISTINCT CASE WHEN system_type = 30 THEN uid END) AS lf_count,
         count(DISTINCT CASE WHEN system_type = 71 THEN uid END) AS tr_count,
         count(DISTINCT CASE WHEN system_type = 21 THEN uid END) AS fq_count,
         0 AS iv_count
  FROM act GROUP BY app_id, channel_id
)
SELECT '2024-01-15' AS day_time, sp.game_id, sp.source,
       CAST(coalesce(a.cj_count, 0) AS BIGINT) AS cj_count,
       CAST(coalesce(a.zj_count, 0) AS BIGINT) AS zj_count,
       CAST(coalesce(a.gj_count, 0) AS BIGINT) AS gj_count,
       CAST(coalesce(a.dj_count, 0) AS BIGINT) AS dj_count,
       CAST(coalesce(a.iv_count, 0) AS BIGINT) AS iv_count,
       CAST(coalesce(a.x_count, 0) AS BIGINT) AS x_count,
       CAST(coalesce(a.gs_count, 0) AS BIGINT) AS gs_count,
       CAST(coalesce(a.lf_count, 0) AS BIGINT) AS lf_count,
       CAST(coalesce(a.tr_count, 0) AS BIGINT) AS tr_count,
       CAST(coalesce(a.fq_count, 0) AS BIGINT) AS fq_count,
       's1' AS play_wear, CAST(sp.app_id AS INTEGER) AS app_id
FROM spine sp LEFT JOIN a ON a.app_id = sp.app_id AND a.channel_id = sp.source
