-- Coded against documented eligibility per wallet-day.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
),
closes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date
                                 ORDER BY event_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
                                          balance_after DESC NULLS LAST) AS rn
    FROM t) WHERE rn = 1
),
flagged AS (
  SELECT *, (balance > 100) AND (days_without_movement >= 1) AS is_eligible
  FROM (SELECT user_id, date, CAST(balance_after AS DOUBLE) AS balance,
               CAST(COALESCE(date - lag(date) OVER (PARTITION BY user_id ORDER BY date NULLS FIRST), 0) AS INTEGER)
                 AS days_without_movement
        FROM closes)
), rates AS (
  SELECT TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual,
         pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS cdi_rate_daily
  FROM cdi_rates
), daily AS (
  SELECT f.*, r.cdi_rate_annual, r.cdi_rate_daily,
         CASE WHEN f.is_eligible THEN f.balance * r.cdi_rate_daily END AS amount_cdi_bonus
  FROM flagged f LEFT JOIN rates r ON f.date = r.date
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
SELECT COALESCE(c.user_id, i.user_id) AS user_id, COALESCE(c.date, i.date) AS date,
       c.is_eligible AS coded_eligible, i.is_eligible AS idle_eligible,
       COALESCE(c.is_eligible = i.is_eligible, false) AS agree
FROM (SELECT * FROM flagged WHERE user_id IS NOT NULL AND date IS NOT NULL) c
FULL OUTER JOIN idle i ON c.user_id = i.user_id AND c.date = i.date
