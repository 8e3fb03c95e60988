-- Mode codes no mode report counts, per log.
SELECT log_name, system_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT uid) AS BIGINT) AS players
FROM (
  SELECT 'log_coin' AS log_name, uid, system_type FROM log_coin
  UNION ALL
  SELECT 'log_pump', uid, system_type FROM log_pump
) r
WHERE system_type IS NULL OR system_type NOT IN (16101, 16102, 16103, 16104, 22, 41, 30, 71, 21, 40, 80, 72)
GROUP BY 1, 2
