-- Movement ids used by two or more wallets.
SELECT transaction_id, count(DISTINCT user_id) AS wallets, count(*) AS rows,
       min(user_id) AS first_user_id, max(user_id) AS last_user_id
FROM wallet_transactions GROUP BY transaction_id HAVING count(DISTINCT user_id) >= 2
