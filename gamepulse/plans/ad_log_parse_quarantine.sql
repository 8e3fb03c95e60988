-- Page views with a valid leading event time, typed, with their UTC event day.
SELECT *, try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time, strftime(CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE), '%Y-%m-%d') AS event_day
FROM ad_log_new WHERE try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
