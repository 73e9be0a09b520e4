-- Coded rule: close per active day, gap to previous active day, eligibility, every rate row of the date.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, date
                               ORDER BY event_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
                                        balance_after DESC NULLS LAST) AS rn
  FROM t
), closes AS (
  SELECT user_id, date, CAST(balance_after AS DOUBLE) AS balance FROM ranked WHERE rn = 1
), gaps AS (
  SELECT *, CAST(COALESCE(date - lag(date) OVER (PARTITION BY user_id ORDER BY date NULLS FIRST), 0) AS INTEGER)
              AS days_without_movement
  FROM closes
), flagged AS (
  SELECT *, (balance > 100) AND (days_without_movement >= 1) AS is_eligible FROM gaps
), rates AS (
  SELECT TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual,
         pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS cdi_rate_daily
  FROM cdi_rates
), priced AS (
  SELECT f.*, r.cdi_rate_annual, r.cdi_rate_daily,
         CASE WHEN f.is_eligible THEN f.balance * r.cdi_rate_daily END AS amount_cdi_bonus
  FROM flagged f LEFT JOIN rates r ON f.date = r.date
)
SELECT user_id, date, balance, days_without_movement, is_eligible, cdi_rate_annual, cdi_rate_daily,
       amount_cdi_bonus,
       CASE WHEN is_eligible
            THEN CAST(round(CAST(CAST(balance + amount_cdi_bonus AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE)
            ELSE balance END AS balance_new
FROM priced
