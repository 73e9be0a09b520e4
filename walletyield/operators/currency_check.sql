-- Currency values other than exactly BRL.
SELECT currency, count(*) AS rows, count(DISTINCT user_id) AS wallets,
       CASE WHEN currency IS NULL THEN 'missing' WHEN upper(trim(currency)) = 'BRL' THEN 'spelling'
            ELSE 'foreign' END AS kind
FROM wallet_transactions WHERE currency IS NULL OR currency <> 'BRL' GROUP BY currency
