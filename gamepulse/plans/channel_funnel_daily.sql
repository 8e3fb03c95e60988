-- Ad views and visitors, new players, new payers and revenue per channel on 2024-01-15.
WITH v AS (
  SELECT l.pvi, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
), ad AS (
  SELECT game_id, source, count(*) AS ad_views, count(DISTINCT pvi) AS ad_visitors FROM v GROUP BY 1, 2
), gp AS (
  SELECT p.id, g.game_id, p.channel_id, p.reg_time FROM player p JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
), fresh AS (
  SELECT game_id, channel_id, count(*) AS new_players,
         count_if(coalesce(EXISTS (SELECT 1 FROM log_player_pay y WHERE y.player_id = gp.id AND y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1), false)) AS new_payers
  FROM gp WHERE reg_time >= 1705276800 AND reg_time < 1705363200 GROUP BY 1, 2
), money AS (
  SELECT gp.game_id, gp.channel_id, sum(y.amount) AS revenue
  FROM log_player_pay y JOIN gp ON gp.id = y.player_id WHERE y.dt IN ('20240115', '20240116') AND y.pay_time >= 1705276800 AND y.pay_time < 1705363200 AND y.pay_status = 1 GROUP BY 1, 2
)
SELECT '2024-01-15' AS day_time, s.game_id, s.source,
       CAST(coalesce(ad.ad_views, 0) AS BIGINT) AS ad_views,
       CAST(coalesce(ad.ad_visitors, 0) AS BIGINT) AS ad_visitors,
       CAST(coalesce(fresh.new_players, 0) AS BIGINT) AS new_players,
       CAST(coalesce(fresh.new_payers, 0) AS BIGINT) AS new_payers,
       CAST(coalesce(money.revenue, 0) AS BIGINT) AS revenue
FROM source_info s
LEFT JOIN ad ON ad.game_id = s.game_id AND ad.source = s.source
LEFT JOIN fresh ON fresh.game_id = s.game_id AND fresh.channel_id = s.source
LEFT JOIN money ON money.game_id = s.game_id AND money.channel_id = s.source
