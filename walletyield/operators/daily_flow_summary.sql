-- Daily money flow by normalized movement type.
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
SELECT date, lower(trim(transaction_type)) AS type, count(*) AS movements, count(DISTINCT user_id) AS wallets,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM m WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
