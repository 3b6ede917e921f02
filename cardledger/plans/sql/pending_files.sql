-- Landing .txt files whose stem has no processed output.
SELECT DISTINCT key, filename FROM landing_files s
WHERE side = 'source' AND lower(filename) LIKE '%.txt'
  AND regexp_replace(filename, '\.[^.]*$', '') NOT IN (
    SELECT regexp_replace(filename, '\.[^.]*$', '') FROM landing_files WHERE side = 'target')
