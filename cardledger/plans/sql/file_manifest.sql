-- Settlement files waiting in the landing folder, newest first.
SELECT DISTINCT key, filename, size, modified FROM landing_files
WHERE side = 'source' AND lower(filename) LIKE '%.txt' AND NOT starts_with(filename, 'leia-me')
ORDER BY modified DESC, key
