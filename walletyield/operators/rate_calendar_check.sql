-- Problems of the rate feed seen as a calendar.
WITH r AS (
  SELECT *, TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date FROM cdi_rates
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS date FROM r WHERE date IS NOT NULL
), per AS (
  SELECT d.date, count(r.date) AS rows, count(DISTINCT r.cdi_rate_annual) AS rates
  FROM days d LEFT JOIN r ON d.date = r.date GROUP BY d.date
)
SELECT strftime(date, '%Y-%m-%d') AS cdi_date, date,
       CASE WHEN rows = 0 THEN 'missing' WHEN rates = 0 THEN 'null_rate' WHEN rates >= 2 THEN 'conflicting'
            WHEN rows >= 2 THEN 'repeated' END AS status, rows, rates
FROM per WHERE rows = 0 OR rates = 0 OR rates >= 2 OR rows >= 2
UNION ALL
SELECT cdi_date, CAST(NULL AS DATE), 'invalid_date', count(*), count(DISTINCT cdi_rate_annual)
FROM r WHERE date IS NULL GROUP BY cdi_date
