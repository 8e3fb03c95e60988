-- Ten referring domains with most views per game on 2024-01-15.
WITH v AS (
  SELECT l.pvi, l.domain_name, c.game_id, c.source, try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS event_time
  FROM ad_log_new l
  JOIN ad_cnf c ON l.token = c.token
  WHERE CAST(try_strptime(regexp_extract(l.create_date, '^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%dT%H:%M:%S') AS DATE) = DATE '2024-01-15'
    AND EXISTS (SELECT 1 FROM source_info s WHERE s.game_id = c.game_id AND s.source = c.source)
), a AS (
  SELECT game_id, trim(domain_name, ' ') AS domain, count(*) AS pv_count, count(DISTINCT pvi) AS uv_count
  FROM v WHERE trim(domain_name, ' ') IS NOT NULL AND trim(domain_name, ' ') <> ''
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pv_count DESC, domain ASC) AS rank FROM a
)
SELECT '2024-01-15' AS day_time, game_id, CAST(rank AS INTEGER) AS rank, domain,
       CAST(pv_count AS BIGINT) AS pv_count, CAST(uv_count AS BIGINT) AS uv_count
FROM r WHERE rank <= 10
