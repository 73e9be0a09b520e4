-- Movements and amount per one-hour event-time window and normalized movement type.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
)
SELECT date_trunc('hour', event_time) AS window_start, lower(trim(transaction_type)) AS type,
       count(*) AS movements, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM t WHERE event_time IS NOT NULL
GROUP BY ALL
