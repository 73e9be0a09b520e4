-- Wallet-days whose latest timestamp carries several closing balances.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
)
SELECT user_id, date, event_time, candidates, chosen_balance FROM (
  SELECT user_id, date, max(event_time) AS event_time,
         count(DISTINCT balance_after) FILTER (WHERE is_last) AS candidates,
         arg_max_null(balance_after, (transaction_id, COALESCE(balance_after, -1e30))) FILTER (WHERE is_last) AS chosen_balance
  FROM (SELECT *, event_time = max(event_time) OVER (PARTITION BY user_id, date) AS is_last
        FROM t WHERE user_id IS NOT NULL AND date IS NOT NULL AND event_time IS NOT NULL)
  GROUP BY user_id, date)
WHERE candidates >= 2
