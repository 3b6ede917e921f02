-- Copy plan from the landing to the processed folder.
WITH src AS (SELECT DISTINCT key, filename, size, modified FROM landing_files WHERE side = 'source'),
tgt AS (
  SELECT filename, modified AS t_mod, size AS t_size FROM (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY modified DESC, size DESC) AS rn
    FROM landing_files WHERE side = 'target') WHERE rn = 1
)
SELECT s.key, s.filename,
  CASE WHEN t.filename IS NULL OR t.t_mod < s.modified THEN 'copy' ELSE 'skip' END AS action,
  coalesce(t.filename IS NOT NULL AND t.t_size <> s.size, false) AS size_mismatch,
  t.t_size AS target_size, t.t_mod AS target_modified
FROM src s LEFT JOIN tgt t ON s.filename = t.filename
