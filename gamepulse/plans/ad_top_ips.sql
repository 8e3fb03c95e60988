-- Twenty source IPs with most page views on 2024-01-15, attributed or not.
WITH a AS (
  SELECT referer_ip, count(*) AS views, count(DISTINCT pvi) AS visitors, count(DISTINCT token) AS tokens
  FROM ad_log_new
  WHERE CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15' AND referer_ip IS NOT NULL
  GROUP BY referer_ip
), r AS (
  SELECT *, row_number() OVER (ORDER BY views DESC, referer_ip ASC) AS rank FROM a
)
SELECT '2024-01-15' AS day_time, CAST(rank AS INTEGER) AS rank, referer_ip,
       CAST(views AS BIGINT) AS views, CAST(visitors AS BIGINT) AS visitors, CAST(tokens AS BIGINT) AS tokens
FROM r WHERE rank <= 20
