-- Daily close per (user_id, date): latest event time, then greatest id, then greatest balance_after.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, date
                            ORDER BY event_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
                                     balance_after DESC NULLS LAST, transaction_date DESC NULLS LAST,
                                     transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                                     balance_before DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id, date) AS movements
  FROM t
)
SELECT user_id, date, transaction_date, transaction_type, amount, balance_before, balance_after, movements
FROM ranked WHERE rn = 1
