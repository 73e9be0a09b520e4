-- Listed transactions files against files that delivered records.
WITH listed AS (
  SELECT * FROM landing_files
  WHERE path = 'raw_files/' || file_name AND ends_with(file_name, '.json') AND contains(file_name, 'transactions')
)
SELECT COALESCE(l.file_name, d.source_file) AS file_name, l.file_name IS NOT NULL AS listed,
       COALESCE(d.n, 0) AS rows, l.size_bytes, l.landed_at,
       CASE WHEN l.file_name IS NOT NULL AND COALESCE(d.n, 0) > 0 THEN 'ok'
            WHEN l.file_name IS NOT NULL THEN 'empty' ELSE 'unlisted' END AS status
FROM listed l FULL OUTER JOIN (SELECT source_file, count(*) AS n FROM wallet_transactions GROUP BY 1) d
  ON l.file_name = d.source_file
