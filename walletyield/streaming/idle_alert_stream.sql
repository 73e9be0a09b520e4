-- Movement times that no other one follows within 24 hours, with the balance left lying above 100.
WITH m AS (
  SELECT user_id, transaction_id, balance_after,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS t
  FROM wallet_transactions WHERE user_id IS NOT NULL
), last AS (
  SELECT user_id, t, balance_after,
         row_number() OVER (PARTITION BY user_id, t ORDER BY transaction_id DESC, balance_after DESC NULLS LAST) AS place
  FROM m WHERE t IS NOT NULL
), spells AS (
  SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS following FROM last WHERE place = 1
)
SELECT user_id, t AS last_movement_at, t + INTERVAL 24 HOUR AS alert_at, balance_after AS balance
FROM spells
WHERE (following IS NULL OR following >= t + INTERVAL 24 HOUR) AND balance_after > 100
  AND t + INTERVAL 24 HOUR <= TIMESTAMP '2024-07-01 00:00:00'
