-- Per month: rated days, rate range and mean, compounded growth.
WITH rcal AS (
  SELECT date, cdi_rate_annual,
         pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS cdi_rate_daily,
         CAST(round(pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1, 12) AS DECIMAL(13, 12)) AS rate
  FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY source_file DESC, cdi_rate_annual DESC) AS rn
        FROM (SELECT TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual, source_file
              FROM cdi_rates) WHERE date IS NOT NULL AND cdi_rate_annual IS NOT NULL)
  WHERE rn = 1
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days_with_rate,
       min(cdi_rate_annual) AS min_rate, max(cdi_rate_annual) AS max_rate, avg(cdi_rate_annual) AS avg_rate,
       product(1 + cdi_rate_daily) - 1 AS month_growth
FROM rcal GROUP BY 1
