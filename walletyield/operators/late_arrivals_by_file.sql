-- Late, early and unreadable movement dates per delivery file.
WITH t AS (
  SELECT *,
         TRY_CAST(try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(substr(transaction_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time
  FROM wallet_transactions
)
SELECT source_file, file_date, count(*) AS rows, count(*) FILTER (WHERE date < file_date) AS late_rows,
       count(*) FILTER (WHERE date > file_date) AS early_rows, count(*) FILTER (WHERE date IS NULL) AS bad_date_rows,
       CAST(max(file_date - date) FILTER (WHERE date < file_date) AS INTEGER) AS max_days_late
FROM (SELECT *, TRY_CAST(try_strptime(regexp_extract(source_file, 'transactions(\d{8})', 1), '%Y%m%d') AS DATE)
                AS file_date FROM t)
GROUP BY source_file, file_date
