-- Posted ledger rows against recomputed payouts, 2024-01-01 to 2024-03-31.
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
),
rcal AS (
  SELECT date, cdi_rate_annual,
         pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS cdi_rate_daily,
         CAST(round(pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1, 12) AS DECIMAL(13, 12)) AS rate
  FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY source_file DESC, cdi_rate_annual DESC) AS rn
        FROM (SELECT TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual, source_file
              FROM cdi_rates) WHERE date IS NOT NULL AND cdi_rate_annual IS NOT NULL)
  WHERE rn = 1
),
payouts AS (
  SELECT 'cdi_' || i.user_id || '_' || strftime(i.date, '%Y%m%d') AS transaction_id, i.user_id, i.date,
         'INTEREST_CREDIT' AS transaction_type,
         CAST(round_even(CAST(i.balance AS DECIMAL(19, 2)) * r.rate, 2) AS DECIMAL(18, 2)) AS amount,
         'BRL' AS currency
  FROM idle i JOIN rcal r ON i.date = r.date
  WHERE i.is_eligible
),
posted AS (
  SELECT user_id, date, count(*) AS ledger_rows,
         arg_max_null(amount, (COALESCE(created_at, TIMESTAMP '0001-01-01 00:00:00'), created_at IS NOT NULL, amount))
           AS ledger_amount
  FROM payout_ledger WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY ALL
), expected AS (
  SELECT user_id, date, amount AS expected_amount FROM payouts
  WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT COALESCE(p.user_id, e.user_id) AS user_id, COALESCE(p.date, e.date) AS date,
       COALESCE(p.ledger_rows, 0) AS ledger_rows, p.ledger_amount, e.expected_amount,
       CASE WHEN p.ledger_rows IS NULL THEN 'missing'
            WHEN e.expected_amount IS NULL THEN 'unexpected'
            WHEN p.ledger_rows >= 2 THEN 'duplicate'
            WHEN p.ledger_amount <> e.expected_amount THEN 'amount_differs'
            ELSE 'match' END AS status
FROM posted p FULL OUTER JOIN expected e ON p.user_id = e.user_id AND p.date = e.date
