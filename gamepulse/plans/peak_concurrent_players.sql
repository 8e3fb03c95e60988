-- Players online at once per game and day; a row keeps its player online for 30 minutes.
WITH e AS (
  SELECT uid, trigger_time AS ms, dt FROM log_coin UNION ALL SELECT uid, trigger_time, dt FROM log_pump
), k AS (
  SELECT DISTINCT g.game_id, e.uid, e.ms
  FROM e JOIN player p ON e.uid = p.id JOIN game_info g ON p.app_id = g.app_id
  WHERE e.ms IS NOT NULL
    AND date_diff('day', CAST(make_timestamp(e.ms * 1000) AS DATE), CAST(try_strptime(e.dt, '%Y%m%d') AS DATE)) BETWEEN 0 AND 1
), spans AS (  -- online until 30 minutes after the row, or until the player's next row
  SELECT game_id, uid, ms AS a, least(ms + 1800000, coalesce(lead(ms) OVER (PARTITION BY game_id, uid ORDER BY ms), ms + 1800000)) AS b FROM k
), pieces AS (  -- cut at midnight
  SELECT game_id, uid, a, least(b, (a // 86400000 + 1) * 86400000) AS b FROM spans
  UNION ALL
  SELECT game_id, uid, (a // 86400000 + 1) * 86400000, b FROM spans WHERE b > (a // 86400000 + 1) * 86400000
), changes AS (
  SELECT game_id, d, ms, sum(n) AS n FROM (
    SELECT game_id, a // 86400000 AS d, a AS ms, 1 AS n FROM pieces UNION ALL SELECT game_id, a // 86400000, b, -1 FROM pieces
  ) GROUP BY game_id, d, ms
), online AS (
  SELECT game_id, d, ms, sum(n) OVER (PARTITION BY game_id, d ORDER BY ms) AS players FROM changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, d ORDER BY players DESC, ms) AS place FROM online
), average AS (
  SELECT game_id, a // 86400000 AS d, sum(b - a) / 86400000 AS players FROM pieces GROUP BY ALL
)
SELECT strftime(make_timestamp(r.d * 86400000000), '%Y-%m-%d') AS day_time, r.game_id,
       CAST(r.players AS BIGINT) AS peak_players, r.ms AS peak_time, CAST(v.players AS DOUBLE) AS average_players
FROM ranked r JOIN average v USING (game_id, d) WHERE r.place = 1
