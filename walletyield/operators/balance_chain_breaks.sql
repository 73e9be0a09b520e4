-- Movements whose opening balance differs from the previous closing balance.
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
SELECT user_id, transaction_id, event_time, prev AS prev_balance_after, balance_before,
       CAST(balance_before - prev AS DECIMAL(19, 2)) AS difference
FROM (SELECT *, lag(balance_after) OVER (PARTITION BY user_id
                                         ORDER BY event_time, transaction_id, balance_after NULLS FIRST,
                                                  balance_before NULLS FIRST, transaction_date NULLS FIRST,
                                                  transaction_type NULLS FIRST, amount NULLS FIRST,
                                                  currency NULLS FIRST) AS prev
      FROM m WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
WHERE prev IS NOT NULL AND balance_before IS NOT NULL AND prev <> balance_before
