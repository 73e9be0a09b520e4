-- Movements whose amount disagrees with the balance change or direction.
SELECT * FROM (
  SELECT transaction_id, user_id, transaction_date, transaction_type, amount, currency, balance_before,
         balance_after, source_file,
         CASE WHEN abs(balance_after - balance_before) <> amount THEN 'delta_mismatch'
              WHEN (lower(trim(transaction_type)) = 'deposit' AND balance_after < balance_before)
                OR (lower(trim(transaction_type)) = 'payment' AND balance_after > balance_before)
              THEN 'wrong_direction' END AS issue
  FROM wallet_transactions
  WHERE amount IS NOT NULL AND balance_before IS NOT NULL AND balance_after IS NOT NULL)
WHERE issue IS NOT NULL
