-- Rate rows of the selected rate files with the compound daily rate on a 252-day basis.
SELECT cdi_date, TRY_CAST(try_strptime(cdi_date, '%Y-%m-%d') AS DATE) AS date, cdi_rate_annual,
       pow(1 + cdi_rate_annual / 100, 1.0 / 252) - 1 AS cdi_rate_daily, source_file
FROM cdi_rates
WHERE source_file IN (SELECT file_name FROM landing_files
                      WHERE path = 'raw_files/' || file_name AND ends_with(file_name, '.json')
                        AND contains(file_name, 'cdi'))
