-- Opening, lowest, highest and closing balance per wallet-day.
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
),
dr AS (
  SELECT user_id, date, count(*) AS movements, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
         arg_min_null(balance_before, (COALESCE(event_time, TIMESTAMP '0001-01-01'), event_time IS NOT NULL, transaction_id,
                                  COALESCE(balance_before, -1e30))) AS open_balance,
         arg_max_null(balance_after, (COALESCE(event_time, TIMESTAMP '0001-01-01'), event_time IS NOT NULL, transaction_id,
                                 COALESCE(balance_after, -1e30))) AS close_balance,
         least(min(balance_before), min(balance_after)) AS min_balance,
         greatest(max(balance_before), max(balance_after)) AS max_balance
  FROM m WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY user_id, date
)
SELECT user_id, date, open_balance, min_balance, max_balance, close_balance FROM dr
