-- Balance of each wallet at 2024-03-31 23:59:59.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
)
SELECT user_id, arg_max_null(balance_after, (event_time, transaction_id, COALESCE(balance_after, -1e30))) AS balance,
       max(event_time) AS last_movement_at
FROM t WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_time <= TIMESTAMP '2024-03-31 23:59:59'
GROUP BY user_id
