-- Mean, least and greatest daily balance per wallet and month.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
),
hclose AS (
  SELECT user_id, date, balance_after, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date
                                 ORDER BY event_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
                                          balance_after DESC NULLS LAST) AS rn
    FROM t WHERE user_id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1 AND date <= DATE '2024-06-30'
), spans AS (
  SELECT *, COALESCE(CAST(lead(date) OVER (PARTITION BY user_id ORDER BY date) - 1 AS DATE), DATE '2024-06-30') AS until
  FROM hclose
), hist AS (
  SELECT user_id, CAST(d AS DATE) AS date, balance_after AS balance, event_time AS last_movement_at, close_date
  FROM (SELECT user_id, balance_after, event_time, date AS close_date,
               unnest(generate_series(CAST(date AS TIMESTAMP), CAST(until AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM spans)
), idle AS (
  SELECT *, COALESCE(balance > 100 AND idle_hours >= 24, false) AS is_eligible
  FROM (SELECT *, CAST(date_diff('second', last_movement_at, CAST(date + 1 AS TIMESTAMP)) AS DOUBLE) / 3600.0
                  AS idle_hours FROM hist)
)
SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       CAST(avg(balance) AS DOUBLE) AS avg_balance, min(balance) AS min_balance, max(balance) AS max_balance
FROM hist GROUP BY ALL
