-- First ten characters of create_date moved one calendar day forward and back.
WITH d AS (
  SELECT substr(create_date, 1, 10) AS day_text,
         CASE WHEN regexp_full_match(substr(create_date, 1, 10), '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(substr(create_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM ad_log_new
)
SELECT day_text, strftime(day + 1, '%Y-%m-%d') AS next_day, strftime(day - 1, '%Y-%m-%d') AS prev_day FROM d
