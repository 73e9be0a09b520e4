-- Balance of every wallet at each month end of January to June 2024.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
),
ends AS (
  SELECT CAST(d AS DATE) AS month_end FROM (SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31',
                                                   DATE '2024-04-30', DATE '2024-05-31', DATE '2024-06-30']) AS d)
), r AS (
  SELECT * FROM t WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
  SELECT user_id, min(event_time) AS first_at FROM r GROUP BY user_id
)
SELECT f.user_id, e.month_end,
       (SELECT arg_max_null(balance_after, (event_time, transaction_id, COALESCE(balance_after, -1e30))) FROM r
        WHERE r.user_id = f.user_id AND r.event_time <= e.month_end + INTERVAL '23:59:59') AS balance,
       (SELECT max(event_time) FROM r
        WHERE r.user_id = f.user_id AND r.event_time <= e.month_end + INTERVAL '23:59:59') AS last_movement_at
FROM firsts f JOIN ends e ON e.month_end + INTERVAL '23:59:59' >= f.first_at
