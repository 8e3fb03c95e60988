-- Rake rows a daily report can count: fields set, filed on the event day or the next.
SELECT uid, system_type, coin, trigger_time, dt FROM log_pump
WHERE uid IS NOT NULL AND system_type IS NOT NULL AND trigger_time IS NOT NULL
  AND (CAST(try_strptime(dt, '%Y%m%d') AS DATE) - (DATE '1970-01-01' + CAST(floor(trigger_time / 86400000) AS INTEGER))) IN (0, 1)
