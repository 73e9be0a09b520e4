-- Landing files of each feed, picked by name.
SELECT f.feed, l.path, l.file_name, l.size_bytes, l.landed_at
FROM landing_files l JOIN (SELECT unnest(['transactions', 'cdi']) AS feed) f
  ON l.path = 'raw_files/' || l.file_name AND ends_with(l.file_name, '.json') AND contains(l.file_name, f.feed)
