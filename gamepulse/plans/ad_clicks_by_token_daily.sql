-- Click-report measures per configured ad token on 2024-01-15; idle tokens get zeros.
WITH v AS (
  SELECT * FROM ad_log WHERE CAST(try_strptime(regexp_extract(create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
), a AS (
  SELECT token,
         count(DISTINCT referer_ip) AS ip_count,
         count_if(coalesce(log_type = 'Load', false)) AS pv_count,
         count(DISTINCT uuid) AS uv_count,
         count_if(coalesce(log_type = 'Btn1Click', false)) AS btn1_count,
         count_if(coalesce(log_type = 'Btn2Click', false)) AS btn2_count,
         count_if(coalesce(log_type = 'Btn3Click', false)) AS btn3_count
  FROM v GROUP BY token
)
SELECT '2024-01-15' AS day_time, c.token, c.game_id, c.source,
       CAST(coalesce(a.ip_count, 0) AS BIGINT) AS ip_count,
       CAST(coalesce(a.pv_count, 0) AS BIGINT) AS pv_count,
       CAST(coalesce(a.uv_count, 0) AS BIGINT) AS uv_count,
       CAST(coalesce(a.btn1_count, 0) AS BIGINT) AS btn1_count,
       CAST(coalesce(a.btn2_count, 0) AS BIGINT) AS btn2_count,
       CAST(coalesce(a.btn3_count, 0) AS BIGINT) AS btn3_count
FROM ad_cnf c LEFT JOIN a ON a.token = c.token
