-- Rake rows with UTC text of their epoch-millisecond time and that text parsed back.
SELECT uid, system_type, coin, trigger_time, dt,
       strftime(make_timestamp((trigger_time // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_text,
       make_timestamp((trigger_time // 1000) * 1000000) AS event_ts
FROM log_pump
