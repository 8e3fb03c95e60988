-- Payers scored 1 to 5 within their game by last payment, number of payments and revenue.
WITH v AS (
  SELECT g.game_id, l.player_id, max(l.pay_time) AS last_pay_time, count(*) AS payments, CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS revenue
  FROM log_player_pay l JOIN player p ON l.player_id = p.id JOIN (SELECT DISTINCT game_id, app_id FROM game_info) g ON p.app_id = g.app_id
  WHERE l.pay_status = 1 AND l.pay_time IS NOT NULL GROUP BY ALL
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (PARTITION BY game_id ORDER BY last_pay_time) - 1) // count(*) OVER (PARTITION BY game_id) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY game_id ORDER BY payments) - 1) // count(*) OVER (PARTITION BY game_id) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY game_id ORDER BY revenue) - 1) // count(*) OVER (PARTITION BY game_id) AS INTEGER) AS revenue_score
FROM v
