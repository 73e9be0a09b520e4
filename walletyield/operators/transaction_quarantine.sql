-- Movements failing validation, with the failed rules in order.
SELECT * FROM (
  SELECT transaction_id, user_id, transaction_date, transaction_type, amount, currency, balance_before,
         balance_after, source_file,
         list_filter([CASE WHEN user_id IS NULL THEN 'null_user' END,
                      CASE WHEN TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) IS NULL
                           THEN 'bad_date' END,
                      CASE WHEN balance_after IS NULL THEN 'null_balance' END,
                      CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM wallet_transactions)
WHERE len(reasons) > 0
