-- OS values outside every OS column, with daily views and visitors.
SELECT strftime(CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE), '%Y-%m-%d') AS day_time, os,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT pvi) AS BIGINT) AS visitors
FROM ad_log_new
WHERE try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  AND (os IS NULL OR os NOT IN ('Windows', 'iPhone/iPod', 'iPad', 'Android'))
GROUP BY 1, 2
