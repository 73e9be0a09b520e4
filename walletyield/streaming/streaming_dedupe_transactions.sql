-- Each distinct movement once, with the first delivery file it came in.
SELECT transaction_id, user_id, transaction_date, transaction_type, amount, currency, balance_before, balance_after,
       min(source_file) AS source_file
FROM wallet_transactions
GROUP BY ALL
