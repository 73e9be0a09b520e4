-- Movements above ten times their wallet's median amount.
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
SELECT m.user_id, m.transaction_id, m.transaction_date, m.amount, CAST(s.middle_two AS DOUBLE) / 2 AS median_amount
FROM m JOIN (SELECT user_id, sorted[(n + 1) // 2] + sorted[n // 2 + 1] AS middle_two
             FROM (SELECT user_id, count(*) AS n, list_sort(list(amount)) AS sorted FROM m
                   WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id HAVING count(*) >= 5)) s
  ON m.user_id = s.user_id
WHERE m.amount IS NOT NULL AND 2 * m.amount > 10 * s.middle_two
