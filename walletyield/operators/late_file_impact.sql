-- The published interest computed anew after every file; rows that a file changes, before and after it.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
), files AS (
  SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name) AS n FROM landing_files
  WHERE path = 'raw_files/' || file_name AND ends_with(file_name, '.json') AND contains(file_name, 'transactions')
), closes AS (
  SELECT n, user_id, date, CAST(balance_after AS DOUBLE) AS balance FROM (
    SELECT a.n, t.*, row_number() OVER (PARTITION BY a.n, user_id, date
                                        ORDER BY event_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
                                                 balance_after DESC NULLS LAST) AS rn
    FROM t JOIN files f ON f.file_name = t.source_file JOIN files a ON a.n >= f.n) WHERE rn = 1
), gaps AS (
  SELECT *, CAST(COALESCE(date - lag(date) OVER (PARTITION BY n, user_id ORDER BY date NULLS FIRST), 0) AS INTEGER) AS gap
  FROM closes
), rates AS (
  SELECT TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual,
         pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS daily
  FROM cdi_rates
), changes AS (
  SELECT f.file_name AS source_file, f.landed_at, a.user_id, a.date, r.cdi_rate_annual,
         b.balance AS old_balance, a.balance AS new_balance,
         b.gap AS old_days_without_movement, a.gap AS new_days_without_movement,
         CASE WHEN b.balance > 100 AND b.gap >= 1 THEN b.balance * r.daily END AS old_amount_cdi_bonus,
         CASE WHEN a.balance > 100 AND a.gap >= 1 THEN a.balance * r.daily END AS new_amount_cdi_bonus
  FROM gaps a JOIN gaps b ON b.n = a.n - 1 AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.date IS NOT DISTINCT FROM b.date
  JOIN files f ON f.n = a.n LEFT JOIN rates r ON r.date = a.date
)
SELECT * FROM changes
WHERE old_balance IS DISTINCT FROM new_balance OR old_days_without_movement IS DISTINCT FROM new_days_without_movement
   OR old_amount_cdi_bonus IS DISTINCT FROM new_amount_cdi_bonus
