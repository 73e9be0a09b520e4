-- Wallets with money and no movement in the 30 days before 2024-06-30.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
),
closes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date
                                 ORDER BY event_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
                                          balance_after DESC NULLS LAST) AS rn
    FROM t) WHERE rn = 1
)
SELECT user_id, last_date, last_balance, CAST(DATE '2024-06-30' - last_date AS INTEGER) AS idle_days
FROM (SELECT user_id, max(date) AS last_date, arg_max_null(balance_after, date) AS last_balance
      FROM closes WHERE user_id IS NOT NULL AND date IS NOT NULL AND date <= DATE '2024-06-30' GROUP BY user_id)
WHERE DATE '2024-06-30' - last_date >= 30 AND last_balance > 0
