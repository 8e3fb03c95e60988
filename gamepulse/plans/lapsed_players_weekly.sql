-- Players active in the week from 2024-01-10 but not in the week after, per game and channel.
WITH u AS (
  SELECT uid, count_if(coalesce(trigger_time < 1705449600000, false)) AS w1, count_if(coalesce(trigger_time >= 1705449600000, false)) AS w2
  FROM log_coin WHERE trigger_time >= 1704844800000 AND trigger_time < 1706054400000 GROUP BY uid
)
SELECT '2024-01-10' AS week_start, g.game_id, p.channel_id AS source,
       CAST(count(*) AS BIGINT) AS active_week1,
       CAST(count_if(coalesce(u.w2 = 0, false)) AS BIGINT) AS lapsed,
       count_if(coalesce(u.w2 = 0, false)) / count(*) AS lapse_rate
FROM u JOIN player p ON p.id = u.uid JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON g.app_id = p.app_id
WHERE u.w1 > 0
GROUP BY g.game_id, p.channel_id
