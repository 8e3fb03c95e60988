-- Page views on the day it was one hour before 2024-01-16 00:30, i.e. 2024-01-15.
SELECT * FROM ad_log_new WHERE CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
