-- One profile row per wallet.
WITH u AS (
  SELECT transaction_id, user_id, transaction_date, transaction_type, amount, currency, balance_before,
         balance_after, min(source_file) AS source_file, count(*) AS copies
  FROM wallet_transactions
  GROUP BY ALL
), m AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM u
)
SELECT user_id, count(*) AS movements, count(DISTINCT date) AS active_days,
       min(event_time) AS first_movement_at, max(event_time) AS last_movement_at,
       arg_max_null(balance_after, (COALESCE(event_time, TIMESTAMP '0001-01-01'), event_time IS NOT NULL, transaction_id,
                               COALESCE(balance_after, -1e30))) AS last_balance
FROM m WHERE user_id IS NOT NULL GROUP BY user_id
