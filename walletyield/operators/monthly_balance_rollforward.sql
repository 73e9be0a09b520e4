-- Monthly roll-forward per wallet; the month before the first one only serves to open it.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
),
ends AS (
  SELECT CAST(d AS DATE) AS month_end FROM (SELECT unnest([DATE '2023-12-31', DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31',
                                                   DATE '2024-04-30', DATE '2024-05-31', DATE '2024-06-30']) AS d)
), r AS (
  SELECT * FROM t WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
  SELECT user_id, min(event_time) AS first_at FROM r GROUP BY user_id
), balances AS (
SELECT f.user_id, e.month_end,
       (SELECT arg_max_null(balance_after, (event_time, transaction_id, COALESCE(balance_after, -1e30))) FROM r
        WHERE r.user_id = f.user_id AND r.event_time <= e.month_end + INTERVAL '23:59:59') AS balance,
       (SELECT max(event_time) FROM r
        WHERE r.user_id = f.user_id AND r.event_time <= e.month_end + INTERVAL '23:59:59') AS last_movement_at
FROM firsts f JOIN ends e ON e.month_end + INTERVAL '23:59:59' >= f.first_at
), flows AS (
  SELECT user_id, last_day(event_time) AS month_end,
         sum(greatest(balance_after - balance_before, 0)) AS money_in,
         sum(greatest(balance_before - balance_after, 0)) AS money_out
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM r) WHERE balance_before IS NOT NULL AND balance_after IS NOT NULL
  GROUP BY ALL
), opened AS (
  SELECT b.user_id, b.month_end, b.balance AS closing_balance, p.user_id IS NULL AS is_first, p.balance AS earlier,
         (SELECT balance_before FROM r WHERE r.user_id = b.user_id
          ORDER BY event_time, transaction_id NULLS FIRST, balance_before NULLS FIRST LIMIT 1) AS first_balance
  FROM balances b LEFT JOIN balances p ON p.user_id = b.user_id AND p.month_end = last_day(b.month_end - INTERVAL 1 MONTH)
  WHERE b.month_end >= DATE '2024-01-31'
), rows AS (
  SELECT o.user_id, CAST(date_trunc('month', o.month_end) AS DATE) AS month,
         CASE WHEN is_first THEN first_balance ELSE earlier END AS opening_balance,
         CAST(COALESCE(money_in, 0) AS DECIMAL(28, 2)) AS money_in, CAST(COALESCE(money_out, 0) AS DECIMAL(28, 2)) AS money_out,
         closing_balance
  FROM opened o LEFT JOIN flows f ON f.user_id = o.user_id AND f.month_end = o.month_end
)
SELECT user_id, month, opening_balance, money_in, money_out,
       CAST(closing_balance - opening_balance - money_in + money_out AS DECIMAL(28, 2)) AS unexplained, closing_balance
FROM rows
