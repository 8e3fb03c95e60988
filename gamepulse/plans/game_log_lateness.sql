-- Rows per log, event day and days between event day and filing partition.
WITH r AS (
  SELECT 'log_coin' AS log_name, (DATE '1970-01-01' + CAST(floor(trigger_time / 86400000) AS INTEGER)) AS d, dt FROM log_coin WHERE trigger_time IS NOT NULL
  UNION ALL
  SELECT 'log_pump', (DATE '1970-01-01' + CAST(floor(trigger_time / 86400000) AS INTEGER)), dt FROM log_pump WHERE trigger_time IS NOT NULL
  UNION ALL
  SELECT 'log_player_pay', (DATE '1970-01-01' + CAST(floor(pay_time / 86400) AS INTEGER)), dt FROM log_player_pay WHERE pay_time IS NOT NULL
), l AS (
  SELECT log_name, d, CAST(CAST(try_strptime(dt, '%Y%m%d') AS DATE) - d AS INTEGER) AS lag_days FROM r
)
SELECT log_name, strftime(d, '%Y-%m-%d') AS event_day, lag_days, CAST(count(*) AS BIGINT) AS rows,
       coalesce(lag_days IN (0, 1), false) AS in_daily_window
FROM l GROUP BY log_name, d, lag_days
