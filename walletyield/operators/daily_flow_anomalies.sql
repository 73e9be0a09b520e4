-- Daily money flow against the same weekday of the eight weeks before.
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
), flows AS (
  SELECT date, sum(amount) AS flow FROM m
  WHERE user_id IS NOT NULL AND date IS NOT NULL AND date <= DATE '2024-06-30' GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS date
  FROM flows
), daily AS (
  SELECT date, CAST(COALESCE(flow, 0) AS DECIMAL(28, 2)) AS flow FROM days LEFT JOIN flows USING (date)
), earlier AS (
  SELECT d.date, CAST(e.flow AS DOUBLE) AS flow
  FROM daily d JOIN daily e ON e.date < d.date AND e.date >= d.date - 56 AND date_diff('day', e.date, d.date) % 7 = 0
), usual AS (
  SELECT date, median(flow) AS usual FROM earlier GROUP BY date HAVING count(*) >= 4
), spread AS (
  SELECT date, median(abs(flow - usual)) AS spread FROM earlier JOIN usual USING (date) GROUP BY date
)
SELECT date, flow, usual, spread, abs(CAST(flow AS DOUBLE) - usual) > 5 * spread AS is_unusual
FROM daily LEFT JOIN usual USING (date) LEFT JOIN spread USING (date)
