-- Monthly retention of wallets by first-movement month.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
),
um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM t
  WHERE user_id IS NOT NULL AND date IS NOT NULL
), c AS (
  SELECT user_id, min(month) AS cohort_month FROM um GROUP BY user_id
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, um.month) AS INTEGER) AS month_offset,
       count(*) AS wallets, any_value(s.n) AS cohort_size
FROM um JOIN c USING (user_id) JOIN (SELECT cohort_month, count(*) AS n FROM c GROUP BY 1) s USING (cohort_month)
GROUP BY 1, 2
