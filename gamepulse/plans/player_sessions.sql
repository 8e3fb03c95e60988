-- Play sessions over both game logs: a gap of more than 30 minutes starts a new one.
WITH e AS (
  SELECT uid, system_type, trigger_time, 1 AS play, 0 AS rake, NULL AS coin FROM log_coin WHERE trigger_time IS NOT NULL
  UNION ALL
  SELECT uid, system_type, trigger_time, 0, 1, coin FROM log_pump WHERE trigger_time IS NOT NULL
), g AS (
  SELECT *, coalesce(trigger_time - lag(trigger_time) OVER (PARTITION BY uid ORDER BY trigger_time) > 1800000, true) AS apart FROM e
), s AS (
  SELECT *, count_if(apart) OVER (PARTITION BY uid ORDER BY trigger_time RANGE UNBOUNDED PRECEDING) AS session FROM g
)
SELECT uid, min(trigger_time) AS session_start, max(trigger_time) AS session_end,
       CAST(sum(play) AS BIGINT) AS play_events, CAST(sum(rake) AS BIGINT) AS rake_events,
       CAST(coalesce(sum(coin), 0) AS BIGINT) AS rake_coins, count(DISTINCT system_type) AS modes_played
FROM s GROUP BY uid, session
