-- Money flow by date, movement type and currency with all subtotals.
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
), flow AS (
  SELECT date, lower(trim(transaction_type)) AS type, upper(trim(currency)) AS currency, amount FROM m
)
SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'date' END, CASE WHEN grouping(type) = 0 THEN 'type' END,
                 CASE WHEN grouping(currency) = 0 THEN 'currency' END) AS level,
       date, type, currency, count(*) AS movements, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM flow GROUP BY CUBE (date, type, currency)
