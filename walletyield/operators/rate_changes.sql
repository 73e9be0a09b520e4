-- Days on which the annual rate changed against the previous rated day.
WITH rcal AS (
  SELECT date, cdi_rate_annual,
         pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS cdi_rate_daily,
         CAST(round(pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1, 12) AS DECIMAL(13, 12)) AS rate
  FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY source_file DESC, cdi_rate_annual DESC) AS rn
        FROM (SELECT TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual, source_file
              FROM cdi_rates) WHERE date IS NOT NULL AND cdi_rate_annual IS NOT NULL)
  WHERE rn = 1
)
SELECT date, previous_date, previous_rate, new_rate, new_rate - previous_rate AS change
FROM (SELECT date, lag(date) OVER (ORDER BY date) AS previous_date,
             lag(cdi_rate_annual) OVER (ORDER BY date) AS previous_rate, cdi_rate_annual AS new_rate FROM rcal)
WHERE previous_date IS NOT NULL AND new_rate <> previous_rate
