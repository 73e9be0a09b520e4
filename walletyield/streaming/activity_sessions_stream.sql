-- Sessions of deduplicated movements per wallet, split by more than 30 minutes without movement.
WITH u AS (
  SELECT DISTINCT transaction_id, user_id, transaction_date, transaction_type, amount, currency, balance_before,
         balance_after
  FROM wallet_transactions
), m AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM u WHERE user_id IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS is_start
  FROM m WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM s
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS movements
FROM n GROUP BY user_id, session
