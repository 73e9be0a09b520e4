-- The first 1000 movements by wallet, timestamp text and id.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
)
SELECT transaction_id, user_id, transaction_date, transaction_type, amount, currency, balance_before,
       balance_after, source_file, date
FROM t ORDER BY user_id NULLS FIRST, transaction_date NULLS FIRST, transaction_id NULLS FIRST LIMIT 1000
