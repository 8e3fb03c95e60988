-- Per player and event day: play and rake events, coins raked, modes played.
WITH r AS (
  SELECT uid, (DATE '1970-01-01' + CAST(floor(trigger_time / 86400000) AS INTEGER)) AS d, system_type, 1 AS play, 0 AS rake, CAST(NULL AS BIGINT) AS coin
  FROM log_coin WHERE trigger_time IS NOT NULL
  UNION ALL
  SELECT uid, (DATE '1970-01-01' + CAST(floor(trigger_time / 86400000) AS INTEGER)), system_type, 0, 1, coin FROM log_pump WHERE trigger_time IS NOT NULL
)
SELECT uid, strftime(d, '%Y-%m-%d') AS day,
       CAST(sum(play) AS BIGINT) AS play_events, CAST(sum(rake) AS BIGINT) AS rake_events,
       CAST(coalesce(sum(coin), 0) AS BIGINT) AS rake_coins,
       CAST(count(DISTINCT system_type) AS BIGINT) AS modes_played
FROM r GROUP BY uid, d
